WITH steps AS (
    SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS previous_date
    FROM (SELECT DISTINCT price_date FROM raw_listings WHERE sale_price > 0)
),
moves AS (
    SELECT price_date, iqr_range, abs(current_median - previous_median) AS distance
    FROM {{ price_moves }}
)
SELECT price_date, previous_date,
       count(distance) AS compared,
       count(*) FILTER (distance > 1.5 * iqr_range) AS flagged_mild,
       count(*) FILTER (distance > 2.0 * iqr_range) AS flagged_default,
       count(*) FILTER (distance > 3.0 * iqr_range) AS flagged_extreme
FROM steps
LEFT JOIN moves USING (price_date)
WHERE previous_date IS NOT NULL
GROUP BY price_date, previous_date
