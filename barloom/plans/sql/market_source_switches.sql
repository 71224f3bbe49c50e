-- uses: market_series
SELECT kind, from_stock, stock AS to_stock, count(*) AS steps,
  avg(abs(return_1)) AS mean_abs_return, max(abs(return_1)) AS max_abs_return
FROM (SELECT *, lag(stock) OVER (PARTITION BY kind ORDER BY bar_time) AS from_stock FROM market_series)
WHERE from_stock IS NOT NULL
GROUP BY kind, from_stock, to_stock
