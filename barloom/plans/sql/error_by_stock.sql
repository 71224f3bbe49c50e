-- uses: score_history
SELECT stock, count(*) AS row_count, avg(predicted_return - target_return) AS mean_error,
  sqrt(avg(pow(predicted_return - target_return, 2))) AS rmse,
  sqrt(avg(pow(target_return, 2))) AS baseline_rmse,
  avg((sign(predicted_return) = sign(target_return))::int) FILTER (target_return <> 0) AS hit_rate
FROM score_history
WHERE target_return IS NOT NULL
GROUP BY stock
