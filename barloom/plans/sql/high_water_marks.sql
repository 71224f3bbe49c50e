-- uses: file_verdicts, file_cells
SELECT stock, max(instant) FILTER (column_name = 'Datetime') AS last_time
FROM file_verdicts LEFT JOIN file_cells USING (file_name)
WHERE verdict NOT IN ('not_csv', 'derived')
GROUP BY stock
