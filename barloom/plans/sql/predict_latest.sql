-- uses: latest_features, score_history
SELECT stock, model_version, bar_time AS last_timestamp, close_price AS last_close,
  predicted_return, predicted_price
FROM latest_features JOIN score_history USING (bar_id, stock, bar_time)
