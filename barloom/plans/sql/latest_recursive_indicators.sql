-- uses: latest_features
SELECT stock, bar_time, close_price, ema_12, ema_26, ema_50, rsi_7, rsi_14, rsi_21,
  macd, macd_signal, macd_histogram, atr_14
FROM latest_features
