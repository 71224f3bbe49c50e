-- One row per feature row of a tradable stock and feature; filled has 0 in place of null.
-- uses: stock_features
SELECT *, coalesce(value, 0) AS filled
FROM stock_features
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (bar_id, stock, bar_time, target_return))))
