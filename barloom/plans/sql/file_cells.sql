-- Every cell below a header, as text, as a time and as a number.
-- uses: file_lines
WITH cells AS (
  SELECT file_name, line_no, unnest(header) AS column_name, unnest(cells[:len(header)]) AS cell
  FROM file_lines
  WHERE line_no > 1
), trimmed AS (SELECT *, trim(cell, ' ') AS t FROM cells)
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
