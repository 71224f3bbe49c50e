-- uses: complete_bars
SELECT bar_id, stock, bar_time,
  lag(close_price, 1) OVER series AS close_lag_1,
  lag(close_price, 2) OVER series AS close_lag_2,
  lag(close_price, 3) OVER series AS close_lag_3,
  lag(close_price, 5) OVER series AS close_lag_5,
  lag(close_price, 10) OVER series AS close_lag_10,
  lag(close_price, 20) OVER series AS close_lag_20,
  lag(close_price, 50) OVER series AS close_lag_50
FROM complete_bars
WINDOW series AS (PARTITION BY stock ORDER BY n)
