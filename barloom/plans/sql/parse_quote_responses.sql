-- uses: quote_cells, route_quote_responses
SELECT response_id, item_no::int AS item_no, stock,
  max(instant) FILTER (field = 'datetime') AS bar_time,
  max(number) FILTER (field = 'open') AS open_price,
  max(number) FILTER (field = 'high') AS high_price,
  max(number) FILTER (field = 'low') AS low_price,
  max(number) FILTER (field = 'close') AS close_price,
  max(number) FILTER (field = 'volume') AS volume
FROM quote_cells JOIN route_quote_responses USING (response_id)
WHERE fault IS NULL
GROUP BY response_id, item_no, stock
HAVING bar_time IS NOT NULL AND open_price + high_price + low_price + close_price IS NOT NULL
