-- The non-empty lines of every file as cells; line 1 is the header.
WITH texts AS (
  SELECT file_name, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '') AS lines
  FROM symbol_files
)
SELECT file_name, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1) AS line_no,
  string_split(unnest(lines), ',') AS cells
FROM texts
