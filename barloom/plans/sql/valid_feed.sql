-- Distinct feed rows that are valid bars.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(volume) THEN volume END AS volume)
FROM bar_feed
WHERE stock IS NOT NULL AND bar_time IS NOT NULL
  AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
