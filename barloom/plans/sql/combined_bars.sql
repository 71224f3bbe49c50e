-- The lines of all usable history files as bars, with the line number as bar_id.
-- uses: file_verdicts, file_cells
SELECT line_no AS bar_id, stock,
  max(instant) FILTER (column_name = 'Datetime') AS bar_time,
  max(number) FILTER (column_name = 'Open') AS open_price,
  max(number) FILTER (column_name = 'High') AS high_price,
  max(number) FILTER (column_name = 'Low') AS low_price,
  max(number) FILTER (column_name = 'Close') AS close_price,
  max(number) FILTER (column_name = 'Volume') AS volume
FROM file_cells JOIN file_verdicts USING (file_name)
WHERE verdict = 'ok'
GROUP BY stock, line_no
