-- uses: file_lines
SELECT file_name, file_name[:-5] AS stock, header,
  CASE
    WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
    WHEN file_name IN ('combined_stock_data.csv', 'combined_stock_data_prepared.csv') THEN 'derived'
    WHEN bool_or(file_text IS NULL) THEN 'unreadable'
    WHEN header IS NULL THEN 'empty'
    WHEN NOT list_contains(header, 'Datetime') THEN 'no_datetime'
    WHEN max(len(cells)) > len(header) THEN 'ragged'
    ELSE 'ok'
  END AS verdict
FROM symbol_files LEFT JOIN file_lines USING (file_name)
GROUP BY file_name, header
