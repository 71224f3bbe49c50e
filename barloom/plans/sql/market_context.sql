-- uses: complete_bars, market_series
WITH indices AS (FROM market_series WHERE kind = 'index'),
  vix AS (FROM market_series WHERE kind = 'volatility')
SELECT bar.bar_id, bar.stock, bar.bar_time,
  CASE WHEN EXISTS (FROM indices) THEN i.return_1 ELSE 0 END AS market_return_1,
  CASE WHEN EXISTS (FROM indices) THEN i.return_5 ELSE 0 END AS market_return_5,
  CASE WHEN EXISTS (FROM vix) THEN v.return_1 ELSE 0 END AS vix_return_1,
  CASE WHEN EXISTS (FROM vix) THEN v.return_5 ELSE 0 END AS vix_return_5,
  CASE WHEN EXISTS (FROM vix) THEN v.close_price ELSE 0 END AS vix_close
FROM complete_bars AS bar
ASOF LEFT JOIN indices AS i ON bar.bar_time >= i.bar_time
ASOF LEFT JOIN vix AS v ON bar.bar_time >= v.bar_time
