-- uses: score_history
WITH closing AS (
  SELECT *, timezone('UTC', bar_time)::date AS bar_day
  FROM score_history
  QUALIFY row_number() OVER (PARTITION BY stock, bar_day ORDER BY bar_time DESC, bar_id DESC) = 1
)
SELECT bar_day, (row_number() OVER (PARTITION BY bar_day ORDER BY predicted_return DESC, stock))::int AS place,
  stock, predicted_return, target_return
FROM closing
QUALIFY place <= 10
