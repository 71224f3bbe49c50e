-- The leaf that each row reaches in each tree of up to 62 splits.
-- A leaf is reached if, among the splits on its path, the row goes right at exactly the right ones.
-- uses: model_inputs
WITH RECURSIVE splits AS (
  SELECT model_version, tree_no, generate_subscripts(threshold, 1) - 1 AS node, unnest(split_feature) AS slot,
    unnest(threshold) AS bound, unnest(left_child) AS if_at_most, unnest(right_child) AS if_above
  FROM model_trees
), paths AS (
  SELECT model_version, tree_no, if(len(threshold) > 0, 0, -1) AS node, 0::bigint AS passed, 0::bigint AS rights
  FROM model_trees
  UNION ALL
  SELECT model_version, tree_no, unnest([if_at_most, if_above]), passed | (1 << node),
    unnest([rights, rights | (1 << node)])
  FROM paths JOIN splits USING (model_version, tree_no, node)
), leaves AS (
  SELECT model_version, tree_no, passed, rights, leaf_value[-node] AS leaf
  FROM paths JOIN model_trees USING (model_version, tree_no)
  WHERE node < 0
), turns AS (
  SELECT bar_id, model_version, tree_no, bit_or((input_value > bound)::bigint << node) AS went_right
  FROM model_inputs JOIN splits USING (model_version, slot)
  GROUP BY bar_id, model_version, tree_no
)
SELECT bar_id, model_version, tree_no, leaf
FROM turns JOIN leaves USING (model_version, tree_no)
WHERE went_right & passed = rights
UNION ALL
SELECT bar_id, model_version, tree_no, leaf
FROM (SELECT DISTINCT bar_id, model_version FROM model_inputs) JOIN leaves USING (model_version)
WHERE passed = 0
