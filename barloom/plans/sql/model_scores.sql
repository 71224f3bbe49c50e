-- The sum of the reached leaves; 0 for a model without trees.
-- uses: model_inputs, reached_leaves
SELECT bar_id, model_version, coalesce(list_sum(list(leaf ORDER BY tree_no)), 0) AS predicted_return
FROM (SELECT DISTINCT bar_id, model_version FROM model_inputs)
LEFT JOIN reached_leaves USING (bar_id, model_version)
GROUP BY bar_id, model_version
