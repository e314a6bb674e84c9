SELECT *
FROM {{ price_moves }}
WHERE abs(current_median - previous_median) > 2.0 * iqr_range
  AND price_date = (SELECT max(price_date) FROM raw_listings WHERE sale_price > 0)
