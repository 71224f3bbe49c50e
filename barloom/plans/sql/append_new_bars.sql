-- uses: valid_feed
SELECT * FROM valid_feed AS offered
WHERE NOT EXISTS (FROM bars WHERE stock = offered.stock AND bar_time >= offered.bar_time)
  AND NOT EXISTS (
    FROM valid_feed WHERE stock = offered.stock AND polled_at < offered.polled_at AND bar_time >= offered.bar_time
  )
