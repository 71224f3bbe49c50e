-- uses: complete_bars
SELECT bar_id, stock, bar_time,
  close_price - lag(close_price, 5) OVER series AS momentum_5,
  close_price - lag(close_price, 10) OVER series AS momentum_10,
  close_price - lag(close_price, 20) OVER series AS momentum_20
FROM complete_bars
WINDOW series AS (PARTITION BY stock ORDER BY n)
