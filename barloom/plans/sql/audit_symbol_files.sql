-- uses: file_verdicts, combined_bars
WITH usable AS (
  SELECT file_name, count(bar_id) AS line_count,
    count(open_price + high_price + low_price + close_price + volume) FILTER (bar_time IS NOT NULL)
      AS complete_count,
    array_to_string(
      list_filter(['Open', 'High', 'Low', 'Close', 'Volume'], lambda name: NOT list_contains(header, name)), ','
    ) AS missing_columns
  FROM file_verdicts LEFT JOIN combined_bars USING (stock)
  WHERE verdict = 'ok'
  GROUP BY file_name, header
)
SELECT file_name, verdict, line_count, complete_count, missing_columns
FROM file_verdicts LEFT JOIN usable USING (file_name)
