-- uses: complete_bars
WITH hours AS (
  SELECT DISTINCT stock, kind, timezone('UTC', date_trunc('hour', timezone('UTC', bar_time))) AS bar_hour
  FROM complete_bars LEFT JOIN market_symbols USING (stock)
), neighbours AS (
  SELECT stock, lag(bar_hour) OVER (PARTITION BY stock ORDER BY bar_hour) AS hour_before, bar_hour AS hour_after
  FROM hours
  WHERE kind IS NULL
)
SELECT stock, hour_before, hour_after, count(*) AS missing_hours
FROM neighbours
JOIN (SELECT DISTINCT bar_hour FROM hours WHERE kind = 'index')
  ON bar_hour > hour_before AND bar_hour < hour_after
GROUP BY stock, hour_before, hour_after
