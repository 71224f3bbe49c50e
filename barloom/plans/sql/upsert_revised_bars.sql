-- uses: valid_bars, valid_feed
WITH stored_last AS (
  SELECT stock, bar_time, struct_pack(open_price, high_price, low_price, close_price, volume) AS former
  FROM valid_bars
  QUALIFY row_number() OVER (PARTITION BY stock, bar_time ORDER BY bar_id DESC) = 1
), delivered_last AS (
  SELECT stock, bar_time, struct_pack(open_price, high_price, low_price, close_price, volume) AS delivered
  FROM valid_feed
  QUALIFY row_number() OVER (PARTITION BY stock, bar_time ORDER BY polled_at DESC, feed_id DESC) = 1
)
SELECT stock, bar_time, unnest(coalesce(delivered, former)),
  CASE
    WHEN former IS NULL THEN 'inserted'
    WHEN delivered IS NOT NULL AND delivered IS DISTINCT FROM former THEN 'updated'
    ELSE 'unchanged'
  END AS change_kind
FROM stored_last FULL JOIN delivered_last USING (stock, bar_time)
