-- uses: complete_bars
SELECT stock, bar_time, bar_id, open_price, high_price, low_price, close_price, volume,
  count(*) OVER same_bar AS copies,
  count(DISTINCT [open_price, high_price, low_price, close_price, volume]) OVER same_bar > 1 AS conflicting
FROM complete_bars
WINDOW same_bar AS (PARTITION BY stock, bar_time)
QUALIFY bar_id = max(bar_id) OVER same_bar
