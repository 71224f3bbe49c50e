-- Valid bars that also have a volume, with their place n in their symbol's series.
-- uses: valid_bars
SELECT *, row_number() OVER (PARTITION BY stock ORDER BY bar_time, bar_id) AS n
FROM valid_bars
WHERE volume IS NOT NULL
