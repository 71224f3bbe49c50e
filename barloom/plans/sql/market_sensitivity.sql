-- uses: period_returns, market_context
WITH joined AS (
  SELECT stock, return_1, market_return_1, vix_return_1
  FROM period_returns NATURAL JOIN market_context ANTI JOIN market_symbols USING (stock)
  WHERE return_1 IS NOT NULL
)
SELECT stock, driver, count(*) AS pair_count,
  CASE WHEN stddev_pop(x) >= 1e-12 THEN regr_slope(return_1, x) END AS beta,
  CASE WHEN least(stddev_pop(x), stddev_pop(return_1)) >= 1e-12 THEN corr(return_1, x) END AS correlation
FROM joined UNPIVOT (x FOR driver IN (market_return_1, vix_return_1))
GROUP BY stock, driver
