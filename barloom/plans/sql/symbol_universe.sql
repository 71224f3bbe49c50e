-- uses: valid_bars, complete_bars
SELECT bars.stock, coalesce(any_value(kind), 'tradable') AS kind, count(*) AS row_count,
  count(v.bar_id) AS valid_count, count(c.bar_id) AS complete_count,
  count(DISTINCT c.bar_time) AS distinct_times, min(c.bar_time) AS first_time, max(c.bar_time) AS last_time
FROM bars
LEFT JOIN market_symbols USING (stock)
LEFT JOIN valid_bars AS v ON v.bar_id = bars.bar_id
LEFT JOIN complete_bars AS c ON c.bar_id = bars.bar_id
WHERE bars.stock IS NOT NULL
GROUP BY bars.stock
