-- uses: model_inputs, latest_features, production_model
SELECT stock, slot, feature, input_value
FROM model_inputs
SEMI JOIN latest_features USING (bar_id)
SEMI JOIN production_model USING (model_version)
WHERE slot IS NOT NULL
