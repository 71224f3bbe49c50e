-- uses: complete_bars
SELECT bar_id, stock, bar_time,
  close_price / nullif(lag(close_price, 1) OVER series, 0) - 1 AS return_1,
  close_price / nullif(lag(close_price, 5) OVER series, 0) - 1 AS return_5,
  close_price / nullif(lag(close_price, 10) OVER series, 0) - 1 AS return_10,
  close_price / nullif(lag(close_price, 20) OVER series, 0) - 1 AS return_20
FROM complete_bars
WINDOW series AS (PARTITION BY stock ORDER BY n)
