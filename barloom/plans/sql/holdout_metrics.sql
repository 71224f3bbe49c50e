-- uses: model_scores, ordered_split, next_return_label
WITH errors AS (
  SELECT model_version, target_return, pow(predicted_return - target_return, 2) AS squared
  FROM model_scores JOIN ordered_split USING (bar_id) JOIN next_return_label USING (bar_id)
  WHERE is_holdout
)
SELECT model_version, stage, count(squared) AS holdout_rows, sqrt(avg(squared)) AS rmse,
  CASE
    WHEN min(target_return) = max(target_return) THEN (sum(squared) = 0)::int
    ELSE 1 - avg(squared) / var_pop(target_return)
  END AS r2,
  r2 < 0 AS low_quality
FROM model_versions LEFT JOIN errors USING (model_version)
GROUP BY model_version, stage
