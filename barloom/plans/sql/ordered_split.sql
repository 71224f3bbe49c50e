-- uses: next_return_label
SELECT bar_id, stock, bar_time, row_number() OVER (ORDER BY stock, bar_time, bar_id) AS row_no,
  row_no > count(*) OVER () - ceil(count(*) OVER () / 5) AS is_holdout
FROM next_return_label ANTI JOIN market_symbols USING (stock)
WHERE target_return IS NOT NULL
