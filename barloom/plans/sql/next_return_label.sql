-- uses: complete_bars
SELECT bar_id, stock, bar_time,
  lead(bar_time) OVER series AS label_time,
  lead(close_price) OVER series / nullif(close_price, 0) - 1 AS target_return
FROM complete_bars
WINDOW series AS (PARTITION BY stock ORDER BY n)
