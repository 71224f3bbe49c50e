-- uses: complete_bars
WITH recent AS (
  SELECT *, list(close_price) OVER (PARTITION BY stock ORDER BY n ROWS 199 PRECEDING) AS closes
  FROM complete_bars
)
SELECT bar_id, stock, bar_time,
  CASE WHEN n >= 5 THEN list_avg(closes[-5:]) END AS rolling_mean_5,
  CASE WHEN n >= 5 THEN list_stddev_samp(closes[-5:]) END AS rolling_std_5,
  CASE WHEN n >= 10 THEN list_avg(closes[-10:]) END AS rolling_mean_10,
  CASE WHEN n >= 10 THEN list_stddev_samp(closes[-10:]) END AS rolling_std_10,
  CASE WHEN n >= 20 THEN list_avg(closes[-20:]) END AS rolling_mean_20,
  CASE WHEN n >= 20 THEN list_stddev_samp(closes[-20:]) END AS rolling_std_20,
  CASE WHEN n >= 50 THEN list_avg(closes[-50:]) END AS rolling_mean_50,
  CASE WHEN n >= 50 THEN list_stddev_samp(closes[-50:]) END AS rolling_std_50,
  CASE WHEN n >= 100 THEN list_avg(closes[-100:]) END AS rolling_mean_100,
  CASE WHEN n >= 100 THEN list_stddev_samp(closes[-100:]) END AS rolling_std_100,
  CASE WHEN n >= 200 THEN list_avg(closes[-200:]) END AS rolling_mean_200,
  CASE WHEN n >= 200 THEN list_stddev_samp(closes[-200:]) END AS rolling_std_200
FROM recent
