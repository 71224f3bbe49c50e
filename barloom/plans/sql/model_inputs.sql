-- What a model reads in every slot: the Production model on all stock rows, the others on the hold-out.
-- uses: stock_features, feature_values, ordered_split, production_model
WITH slots AS (
  SELECT model_version, unnest(feature_columns) AS feature, generate_subscripts(feature_columns, 1) - 1 AS slot
  FROM model_versions
), wanted AS (
  SELECT bar_id, stock, (SELECT model_version FROM production_model) AS model_version FROM stock_features
  UNION
  SELECT bar_id, stock, unnest((SELECT list(model_version) FROM model_versions))
  FROM ordered_split
  WHERE is_holdout
)
SELECT bar_id, stock, model_version, slot::int AS slot, feature,
  CASE WHEN feature = 'stock_' || stock THEN 1 ELSE coalesce(filled, 0) END AS input_value
FROM wanted LEFT JOIN slots USING (model_version) LEFT JOIN feature_values USING (bar_id, stock, feature)
