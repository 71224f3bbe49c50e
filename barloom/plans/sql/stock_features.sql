-- The feature rows of tradable stocks.
-- uses: feature_frame
SELECT * FROM feature_frame ANTI JOIN market_symbols USING (stock)
