-- uses: valid_bars, valid_feed, append_new_bars
WITH kept AS (FROM valid_bars UNION ALL BY NAME FROM append_new_bars),
fates AS (
  SELECT feed_id,
    CASE
      WHEN feed_id IN (SELECT feed_id FROM append_new_bars) THEN 'appended'
      WHEN EXISTS (
        FROM kept
        WHERE stock = f.stock AND bar_time = f.bar_time AND open_price = f.open_price
          AND high_price = f.high_price AND low_price = f.low_price AND close_price = f.close_price
          AND volume IS NOT DISTINCT FROM f.volume
      ) THEN 'repeated'
      WHEN EXISTS (FROM kept WHERE stock = f.stock AND bar_time = f.bar_time) THEN 'revised'
      ELSE 'backfilled'
    END AS fate
  FROM valid_feed AS f
)
SELECT stock, count(*) AS delivered, count(*) - count(DISTINCT feed_id) AS redelivered,
  count(DISTINCT feed_id) FILTER (fate IS NULL) AS invalid,
  count(DISTINCT feed_id) FILTER (fate = 'appended') AS appended,
  count(DISTINCT feed_id) FILTER (fate = 'repeated') AS repeated,
  count(DISTINCT feed_id) FILTER (fate = 'revised') AS revised,
  count(DISTINCT feed_id) FILTER (fate = 'backfilled') AS backfilled
FROM bar_feed LEFT JOIN fates USING (feed_id)
WHERE stock IS NOT NULL
GROUP BY stock
