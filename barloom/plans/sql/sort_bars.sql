SELECT bar_id, stock, bar_time,
  row_number() OVER (ORDER BY stock NULLS LAST, bar_time NULLS LAST, bar_id) AS row_no,
  row_number() OVER (PARTITION BY stock ORDER BY bar_time NULLS LAST, bar_id) AS series_no
FROM bars
