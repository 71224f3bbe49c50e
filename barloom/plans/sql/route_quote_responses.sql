-- uses: quote_documents, quote_cells
WITH contents AS (
  SELECT response_id,
    bool_and(json_type(item) IS NOT DISTINCT FROM 'OBJECT')
      AND count(DISTINCT field) FILTER (cell IS NOT NULL) = 6 AS fits_schema,
    bool_or(field = 'datetime' AND cell <> '' AND instant IS NULL) AS has_bad_time
  FROM quote_cells
  GROUP BY response_id
), judged AS (
  SELECT *,
    CASE
      WHEN http_status IS NULL OR http_status >= 400 THEN 'transport'
      WHEN document IS NULL THEN 'bad_json'
      WHEN (document ->> 'values') IS NULL THEN 'no_values'
      WHEN fits_schema IS NOT TRUE THEN 'bad_schema'
      WHEN has_bad_time THEN 'bad_time'
    END AS fault
  FROM quote_documents LEFT JOIN contents USING (response_id)
)
SELECT response_id, stock,
  CASE WHEN fault IS NULL THEN 'ok' WHEN is_optional THEN 'skipped' ELSE 'failed' END AS outcome, fault,
  CASE WHEN fault = 'no_values' THEN
    coalesce(nullif(document ->> 'message', ''), nullif(document ->> 'status', ''), 'unbekannte API-Antwort')
  END AS reason
FROM judged LEFT JOIN market_symbols USING (stock)
