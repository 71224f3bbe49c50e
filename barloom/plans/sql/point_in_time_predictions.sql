-- uses: complete_bars, score_history
WITH cutoffs AS (
  SELECT DISTINCT timezone('UTC', date_trunc('week', timezone('UTC', bar_time)) + INTERVAL 7 DAYS) AS cutoff
  FROM complete_bars
)
SELECT cutoff, stock, bar_time AS last_timestamp, close_price AS last_close, predicted_return, predicted_price
FROM score_history
JOIN complete_bars USING (bar_id, stock, bar_time)
JOIN cutoffs ON bar_time < cutoff
QUALIFY row_number() OVER (PARTITION BY cutoff, stock ORDER BY n DESC) = 1
