-- uses: complete_bars
WITH ranges AS (
  SELECT *, lag(close_price) OVER (PARTITION BY stock ORDER BY n) AS previous,
    greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous)) AS true_range
  FROM complete_bars
), so_far AS (
  SELECT *, list(true_range) OVER (PARTITION BY stock ORDER BY n) AS true_ranges FROM ranges
)
SELECT bar_id, stock, bar_time, true_range,
  CASE WHEN n >= 14 THEN list_reduce(true_ranges, lambda y, x: (13 * y + x) / 14) END AS atr_14
FROM so_far
