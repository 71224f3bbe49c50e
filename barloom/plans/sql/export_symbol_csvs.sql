-- uses: valid_bars
WITH timed AS (
  SELECT *, timezone('Europe/Berlin', bar_time) AS wall_time,
    date_diff('hour', timezone('UTC', bar_time), wall_time) AS hours_ahead
  FROM valid_bars
)
SELECT stock, row_number() OVER (PARTITION BY stock ORDER BY bar_time, bar_id) AS line_no,
  strftime(wall_time, '%Y-%m-%d %H:%M:%S') || printf('+%02d:00', hours_ahead) AS local_time,
  open_price, high_price, low_price, close_price, volume
FROM timed
