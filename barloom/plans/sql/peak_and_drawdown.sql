-- uses: complete_bars
WITH peaks AS (
  SELECT *, max(close_price) OVER (PARTITION BY stock ORDER BY n) AS peak_close FROM complete_bars
)
SELECT bar_id, stock, bar_time, peak_close,
  close_price / nullif(peak_close, 0) - 1 AS drawdown,
  n - max(n) FILTER (close_price = peak_close) OVER (PARTITION BY stock ORDER BY n) AS bars_since_peak
FROM peaks
