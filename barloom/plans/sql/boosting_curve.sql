-- uses: reached_leaves, production_model, ordered_split, next_return_label
WITH staged AS (
  SELECT bar_id, row_number() OVER trees AS tree_count, sum(leaf) OVER trees AS prediction
  FROM reached_leaves SEMI JOIN production_model USING (model_version)
  WINDOW trees AS (PARTITION BY bar_id ORDER BY tree_no)
)
SELECT tree_count::int AS tree_count,
  sqrt(avg(pow(prediction - target_return, 2)) FILTER (NOT is_holdout)) AS train_rmse,
  sqrt(avg(pow(prediction - target_return, 2)) FILTER (is_holdout)) AS holdout_rmse
FROM staged JOIN ordered_split USING (bar_id) JOIN next_return_label USING (bar_id)
GROUP BY tree_count
