-- uses: feature_values
WITH signals(signal_name, feature, direction, bound) AS (
  VALUES ('macd_up', 'macd_histogram', 1, 0), ('macd_down', 'macd_histogram', -1, 0),
    ('rsi_high', 'rsi_14', 1, 70), ('rsi_low', 'rsi_14', -1, 30),
    ('above_band', 'zscore_20', 1, 2), ('below_band', 'zscore_20', -1, -2)
), firings AS (
  SELECT stock, signal_name, target_return, (value - bound) * direction > 1e-9 AS met
  FROM feature_values JOIN signals USING (feature)
  QUALIFY met AND NOT lag(met) OVER (PARTITION BY stock, signal_name ORDER BY bar_time, bar_id)
)
SELECT stock, signal_name, count(*) AS firings, avg(target_return) AS mean_return,
  avg((target_return > 0)::int) AS up_share
FROM firings
WHERE target_return IS NOT NULL
GROUP BY stock, signal_name
