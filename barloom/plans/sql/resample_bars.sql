-- uses: compact_history
SELECT grain, stock, timezone('UTC', date_trunc(grain, timezone('UTC', bar_time))) AS period_start,
  arg_min(open_price, bar_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
  arg_max(close_price, bar_time) AS close_price, sum(volume) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM compact_history)
GROUP BY grain, stock, period_start
