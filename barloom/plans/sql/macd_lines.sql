-- uses: exponential_averages
WITH so_far AS (
  SELECT bar_id, stock, bar_time, ema_12 - ema_26 AS macd,
    list(ema_12 - ema_26) FILTER (ema_26 IS NOT NULL) OVER series AS lines
  FROM exponential_averages
  WINDOW series AS (PARTITION BY stock ORDER BY bar_time, bar_id)
)
SELECT bar_id, stock, bar_time, macd,
  CASE WHEN len(lines) >= 9 THEN list_reduce(lines, lambda y, x: 0.8 * y + 0.2 * x) END AS macd_signal,
  macd - macd_signal AS macd_histogram
FROM so_far
