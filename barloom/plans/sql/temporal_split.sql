-- uses: next_return_label
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY bar_time, stock, bar_id) AS row_no,
    row_no > count(*) OVER () - ceil(count(*) OVER () / 5) AS is_holdout
  FROM next_return_label ANTI JOIN market_symbols USING (stock)
  WHERE target_return IS NOT NULL
)
SELECT bar_id, stock, bar_time, row_no,
  CASE
    WHEN is_holdout THEN 'holdout'
    WHEN label_time > (SELECT min(bar_time) FROM ranked WHERE is_holdout) THEN 'purged'
    ELSE 'train'
  END AS side
FROM ranked
