-- uses: prepare_training_table
WITH cells AS (
  SELECT bar_id, name, value
  FROM prepare_training_table UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (bar_id, stock, bar_time))))
)
SELECT a.name AS column_a, b.name AS column_b,
  CASE
    WHEN least(stddev_pop(a.value), stddev_pop(b.value)) >= 1e-12 THEN corr(a.value, b.value)
  END AS correlation
FROM cells AS a JOIN cells AS b ON a.bar_id = b.bar_id AND a.name < b.name
GROUP BY a.name, b.name
