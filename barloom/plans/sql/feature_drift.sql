-- uses: feature_values
WITH labelled AS (FROM feature_values WHERE target_return IS NOT NULL),
  overall AS (SELECT feature, avg(filled) AS level, stddev_pop(filled) AS spread FROM labelled GROUP BY feature)
SELECT date_trunc('month', timezone('UTC', bar_time))::date AS month_start, feature, count(*) AS row_count,
  avg(filled) AS mean_value, stddev_pop(filled) AS std_value,
  CASE WHEN spread >= 1e-12 THEN (avg(filled) - level) / spread END AS drift
FROM labelled JOIN overall USING (feature)
GROUP BY month_start, feature, level, spread
