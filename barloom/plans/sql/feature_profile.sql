-- uses: feature_values
SELECT feature, count(*) AS row_count, count(*) - count(value) AS null_count, min(value) AS min_value,
  max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM feature_values
WHERE target_return IS NOT NULL
GROUP BY feature
