-- uses: complete_bars, rolling_mean_std
SELECT bar_id, stock, bar_time,
  rolling_mean_20 AS bollinger_middle,
  rolling_mean_20 + 2 * rolling_std_20 AS bollinger_upper,
  rolling_mean_20 - 2 * rolling_std_20 AS bollinger_lower,
  (bollinger_upper - bollinger_lower) / nullif(rolling_mean_20, 0) AS bollinger_bandwidth,
  (close_price - rolling_mean_20) / nullif(rolling_std_20, 0) AS zscore_20
FROM complete_bars JOIN rolling_mean_std USING (bar_id, stock, bar_time)
