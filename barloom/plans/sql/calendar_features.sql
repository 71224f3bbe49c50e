-- uses: complete_bars
WITH angles AS (
  SELECT *, timezone('UTC', bar_time) AS utc,
    2 * pi() * (isodow(utc) - 1) / 7 AS day_angle,
    2 * pi() * month(utc) / 12 AS month_angle
  FROM complete_bars
)
SELECT bar_id, stock, bar_time,
  sin(day_angle) AS dayofweek_sin, cos(day_angle) AS dayofweek_cos,
  sin(month_angle) AS month_sin, cos(month_angle) AS month_cos
FROM angles
