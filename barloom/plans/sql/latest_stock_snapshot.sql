-- uses: latest_features
SELECT stock, bar_time, close_price, return_1, rolling_mean_20, zscore_20, rsi_14,
  (max(epoch_us(bar_time)) OVER () - epoch_us(bar_time)) // 1000000 AS seconds_behind
FROM latest_features
