SELECT * EXCLUDE (item_name)
FROM {{ price_moves }}
WHERE abs(current_median - previous_median) > 2.0 * iqr_range
