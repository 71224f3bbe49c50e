-- uses: high_water_marks
WITH windows AS (
  SELECT DISTINCT stock, timezone('UTC', last_time) AS mark,
    date_trunc('hour', TIMESTAMP '2025-11-03 15:07:30') AS until
  FROM watchlist LEFT JOIN high_water_marks USING (stock)
)
SELECT stock, mark IS NULL AS first_load,
  strftime(coalesce(mark - INTERVAL 1 HOUR, until - INTERVAL 720 HOURS), '%Y-%m-%d %H:%M:%S') AS start_date,
  strftime(until, '%Y-%m-%d %H:%M:%S') AS end_date,
  '1h' AS bar_interval, 5000 AS outputsize, 'UTC' AS time_zone
FROM windows
