-- uses: prepare_training_table, feature_values
WITH names AS (
  SELECT json_keys(to_json(example))[4:-2] AS in_order FROM prepare_training_table AS example LIMIT 1
)
SELECT list_position((SELECT in_order FROM names), feature) - 1 AS slot, feature,
  avg(abs(filled)) AS mean_abs, max(abs(filled)) AS max_abs
FROM feature_values
WHERE target_return IS NOT NULL
GROUP BY feature
UNION ALL
SELECT (58 + row_number() OVER (ORDER BY stock))::int, 'stock_' || stock, count(*) / sum(count(*)) OVER (), 1
FROM prepare_training_table
GROUP BY stock
