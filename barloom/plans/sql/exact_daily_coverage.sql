-- The counts that the daily coverage report estimates.
-- uses: complete_bars
WITH dated AS (
  SELECT stock, timezone('UTC', bar_time)::date AS bar_day
  FROM complete_bars ANTI JOIN market_symbols USING (stock)
)
SELECT bar_day, count(*) AS bar_count, count(DISTINCT stock) AS stocks_day,
  (
    SELECT count(DISTINCT stock) FROM dated WHERE bar_day BETWEEN today.bar_day - 29 AND today.bar_day
  ) AS stocks_30_days
FROM dated AS today
GROUP BY bar_day
