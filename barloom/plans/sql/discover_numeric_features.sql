-- uses: file_verdicts, file_cells
WITH headers AS (SELECT file_name, unnest(header) AS column_name FROM file_verdicts WHERE verdict = 'ok')
SELECT column_name, count(DISTINCT file_name) AS file_count,
  count(*) FILTER (cell <> '') AS filled_cells, count(number) AS numeric_cells,
  CASE
    WHEN column_name IN ('Open', 'High', 'Low', 'Close', 'Volume') THEN true
    WHEN column_name IN ('Datetime', 'stock', 'target_return') THEN false
    ELSE filled_cells = numeric_cells
  END AS is_feature
FROM headers LEFT JOIN file_cells USING (file_name, column_name)
GROUP BY column_name
