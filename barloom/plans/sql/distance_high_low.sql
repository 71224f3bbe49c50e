-- uses: complete_bars
SELECT bar_id, stock, bar_time,
  CASE WHEN n >= 20 THEN close_price / nullif(max(high_price) OVER last_20, 0) - 1 END AS distance_high_20,
  CASE WHEN n >= 20 THEN close_price / nullif(min(low_price) OVER last_20, 0) - 1 END AS distance_low_20,
  CASE WHEN n >= 50 THEN close_price / nullif(max(high_price) OVER last_50, 0) - 1 END AS distance_high_50,
  CASE WHEN n >= 50 THEN close_price / nullif(min(low_price) OVER last_50, 0) - 1 END AS distance_low_50
FROM complete_bars
WINDOW
  last_20 AS (PARTITION BY stock ORDER BY n ROWS 19 PRECEDING),
  last_50 AS (PARTITION BY stock ORDER BY n ROWS 49 PRECEDING)
