-- uses: stock_features, model_scores, production_model
SELECT bar_id, stock, bar_time, model_version, predicted_return,
  close_price * (1 + predicted_return) AS predicted_price, target_return
FROM stock_features
JOIN model_scores USING (bar_id)
SEMI JOIN production_model USING (model_version)
