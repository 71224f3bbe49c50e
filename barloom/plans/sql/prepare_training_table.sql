-- uses: stock_features
SELECT bar_id, stock, bar_time, coalesce(COLUMNS(* EXCLUDE (bar_id, stock, bar_time)), 0)
FROM stock_features
WHERE target_return IS NOT NULL
