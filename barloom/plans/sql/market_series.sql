-- uses: complete_bars
WITH pooled AS (
  SELECT kind, bar_time, stock, close_price
  FROM complete_bars JOIN market_symbols USING (stock)
  QUALIFY row_number() OVER (PARTITION BY kind, bar_time ORDER BY stock DESC, bar_id DESC) = 1
)
SELECT *,
  close_price / nullif(lag(close_price, 1) OVER series, 0) - 1 AS return_1,
  close_price / nullif(lag(close_price, 5) OVER series, 0) - 1 AS return_5
FROM pooled
WINDOW series AS (PARTITION BY kind ORDER BY bar_time)
