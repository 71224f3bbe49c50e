-- uses: stock_features
SELECT * FROM stock_features
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY bar_time DESC, bar_id DESC) = 1
