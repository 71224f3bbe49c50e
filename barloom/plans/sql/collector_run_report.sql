-- uses: watched_responses
WITH results AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', polled_at))) AS run_hour, stock,
    arg_max(outcome, turn) AS result, count(fault) AS faults
  FROM watched_responses
  GROUP BY run_hour, stock
)
SELECT run_hour,
  count(*) FILTER (result = 'ok') AS stocks_ok,
  count(*) FILTER (result = 'ok' AND faults > 0) AS stocks_recovered,
  count(*) FILTER (result = 'skipped') AS stocks_skipped,
  count(*) FILTER (result = 'failed') AS stocks_failed,
  (SELECT count(DISTINCT stock) FROM watchlist) - count(*) AS stocks_unasked,
  stocks_failed > 0 AS run_failed
FROM results
GROUP BY run_hour
