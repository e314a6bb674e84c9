-- Every item's move between two dates that follow each other in the whole table.
WITH days AS (
    SELECT *, dense_rank() OVER (ORDER BY price_date) AS day_no
    FROM {{ daily_price_summary }}
)
SELECT c.item_code, c.price_date, c.item_name,
       p.median_price AS previous_median,
       c.median_price AS current_median,
       TRY_CAST(
           round_even(10000 * (c.median_price - p.median_price)::DOUBLE / p.median_price, 0)::BIGINT
           * 0.01 AS DECIMAL(8, 2)
       ) AS pct_change,
       c.p75_price - c.p25_price AS iqr_range
FROM days c
JOIN days p ON p.item_code = c.item_code AND p.day_no = c.day_no - 1
WHERE c.p75_price > c.p25_price
