-- Every field of every quoted bar, as text, as a time and as a number.
-- uses: quote_documents
WITH items AS (
  SELECT response_id, generate_subscripts(document -> '$.values[*]', 1) - 1 AS item_no,
    unnest(document -> '$.values[*]') AS item
  FROM quote_documents
), fields AS (
  SELECT *, unnest(['datetime', 'open', 'high', 'low', 'close', 'volume']) AS field FROM items
), trimmed AS (SELECT *, item ->> field AS cell, trim(cell, ' ') AS t FROM fields)
SELECT * EXCLUDE (t),
  CASE
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      THEN timezone('UTC', try_cast(t AS timestamp))
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)')
      THEN try_cast(t AS timestamptz)
  END AS instant,
  CASE
    WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS double))
      THEN try_cast(t AS double)
  END AS number
FROM trimmed
