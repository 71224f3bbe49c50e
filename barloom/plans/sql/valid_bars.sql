-- Stored bars with a symbol, a time and four finite prices. A volume that is not finite is null.
SELECT * REPLACE (CASE WHEN isfinite(volume) THEN volume END AS volume)
FROM bars
WHERE stock IS NOT NULL AND bar_time IS NOT NULL
  AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
