SELECT bar_id, stock, bar_time,
  CASE
    WHEN stock IS NULL THEN 'no_stock'
    WHEN bar_time IS NULL THEN 'no_time'
    WHEN (
      isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
    ) IS NOT TRUE THEN 'no_price'
    WHEN isfinite(volume) IS NOT TRUE THEN 'no_volume'
    WHEN least(open_price, high_price, low_price, close_price) <= 0 OR volume < 0 THEN 'not_positive'
    WHEN open_price NOT BETWEEN low_price AND high_price THEN 'bad_range'
    WHEN close_price NOT BETWEEN low_price AND high_price THEN 'bad_range'
  END AS reason
FROM bars
WHERE reason IS NOT NULL
