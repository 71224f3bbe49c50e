-- uses: score_history
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY predicted_return, stock, bar_time, bar_id) - 1 AS place,
    count(*) OVER () AS total
  FROM score_history
  WHERE target_return IS NOT NULL
)
SELECT (place * 10 // total + 1)::int AS group_no, count(*) AS row_count,
  avg(predicted_return) AS mean_prediction, avg(target_return) AS mean_return,
  avg((target_return > 0)::int) AS up_share
FROM ranked
GROUP BY group_no
