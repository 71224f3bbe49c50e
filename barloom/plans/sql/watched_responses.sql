-- The routed responses of watched symbols, numbered in each symbol's order of arrival.
-- uses: quote_documents, route_quote_responses
SELECT response_id, stock, polled_at, outcome, fault,
  row_number() OVER (PARTITION BY stock ORDER BY polled_at, response_id) AS turn
FROM quote_documents JOIN route_quote_responses USING (response_id, stock) SEMI JOIN watchlist USING (stock)
