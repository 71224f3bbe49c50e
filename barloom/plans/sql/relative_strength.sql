-- uses: complete_bars
WITH moves AS (
  SELECT *, close_price - lag(close_price) OVER (PARTITION BY stock ORDER BY n) AS move FROM complete_bars
), so_far AS (
  SELECT *,
    list(greatest(move, 0)) FILTER (n > 1) OVER series AS gains,
    list(greatest(-move, 0)) FILTER (n > 1) OVER series AS losses
  FROM moves
  WINDOW series AS (PARTITION BY stock ORDER BY n)
), smoothed AS (
  SELECT bar_id, stock, bar_time,
    CASE WHEN n > 7 THEN list_reduce(gains, lambda y, x: (1 - 1 / 7) * y + x / 7) END AS gain_7,
    CASE WHEN n > 7 THEN list_reduce(losses, lambda y, x: (1 - 1 / 7) * y + x / 7) END AS loss_7,
    CASE WHEN n > 14 THEN list_reduce(gains, lambda y, x: (1 - 1 / 14) * y + x / 14) END AS gain_14,
    CASE WHEN n > 14 THEN list_reduce(losses, lambda y, x: (1 - 1 / 14) * y + x / 14) END AS loss_14,
    CASE WHEN n > 21 THEN list_reduce(gains, lambda y, x: (1 - 1 / 21) * y + x / 21) END AS gain_21,
    CASE WHEN n > 21 THEN list_reduce(losses, lambda y, x: (1 - 1 / 21) * y + x / 21) END AS loss_21
  FROM so_far
)
SELECT bar_id, stock, bar_time,
  CASE WHEN loss_7 > 0 THEN 100 - 100 / (1 + gain_7 / loss_7) WHEN gain_7 > 0 THEN 100 END AS rsi_7,
  CASE WHEN loss_14 > 0 THEN 100 - 100 / (1 + gain_14 / loss_14) WHEN gain_14 > 0 THEN 100 END AS rsi_14,
  CASE WHEN loss_21 > 0 THEN 100 - 100 / (1 + gain_21 / loss_21) WHEN gain_21 > 0 THEN 100 END AS rsi_21
FROM smoothed
