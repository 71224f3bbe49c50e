-- Every value is folded from the first close of its series.
-- uses: complete_bars
WITH so_far AS (
  SELECT *, list(close_price) OVER (PARTITION BY stock ORDER BY n) AS closes FROM complete_bars
)
SELECT bar_id, stock, bar_time,
  CASE WHEN n >= 12 THEN list_reduce(closes, lambda y, x: y + (x - y) * 2 / (12 + 1)) END AS ema_12,
  CASE WHEN n >= 26 THEN list_reduce(closes, lambda y, x: y + (x - y) * 2 / (26 + 1)) END AS ema_26,
  CASE WHEN n >= 50 THEN list_reduce(closes, lambda y, x: y + (x - y) * 2 / (50 + 1)) END AS ema_50
FROM so_far
