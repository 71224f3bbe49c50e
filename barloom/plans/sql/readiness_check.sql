-- uses: production_model
WITH parts AS (
  SELECT (SELECT model_version FROM production_model) AS model_version,
    EXISTS (FROM model_trees JOIN production_model USING (model_version)) AS model_loaded,
    coalesce((SELECT len(feature_columns) FROM production_model), 0)::int AS feature_count,
    (SELECT count(*) FROM bars) AS bar_count
)
SELECT if(model_loaded AND feature_count > 0 AND bar_count > 0, 'healthy', 'unhealthy') AS status, *
FROM parts
