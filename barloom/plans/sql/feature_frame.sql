-- uses: complete_bars, close_lags, period_returns, rolling_mean_std, exponential_averages
-- uses: relative_strength, macd_lines, bollinger_zscore, average_true_range, distance_high_low
-- uses: price_momentum, market_context, calendar_features, next_return_label
SELECT bar_id, stock, bar_time, open_price, high_price, low_price, close_price, volume,
  COLUMNS('^close_lag_'), COLUMNS('^return_'), COLUMNS('^rolling_'), COLUMNS('^ema_'), COLUMNS('^rsi_'),
  COLUMNS('^macd'), COLUMNS('^bollinger_'), atr_14, COLUMNS('^distance_'), zscore_20, COLUMNS('^momentum_'),
  COLUMNS('^market_|^vix_'), COLUMNS('_sin$|_cos$'), target_return
FROM complete_bars
NATURAL JOIN close_lags
NATURAL JOIN period_returns
NATURAL JOIN rolling_mean_std
NATURAL JOIN exponential_averages
NATURAL JOIN relative_strength
NATURAL JOIN macd_lines
NATURAL JOIN bollinger_zscore
NATURAL JOIN average_true_range
NATURAL JOIN distance_high_low
NATURAL JOIN price_momentum
NATURAL JOIN market_context
NATURAL JOIN calendar_features
NATURAL JOIN next_return_label
