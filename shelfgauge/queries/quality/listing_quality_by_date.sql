WITH days AS (
    SELECT price_date, count(*) AS listings, count(DISTINCT item_code) AS item_count,
           count(*) - count(sale_price) AS null_prices
    FROM raw_listings
    GROUP BY price_date
)
SELECT *,
       (round_even(1000 * item_count / 124, 0)::BIGINT * 0.1)::DECIMAL(12, 1) AS coverage_pct,
       (round_even(10000 * null_prices / listings, 0)::BIGINT * 0.01)::DECIMAL(5, 2) AS null_pct,
       CASE WHEN item_count >= 0.9 * 124 THEN 'PASS' ELSE 'WARN' END AS coverage_status,
       CASE WHEN null_prices <= 0.1 * listings THEN 'PASS' ELSE 'WARN' END AS null_status,
       price_date = max(price_date) OVER () AS is_latest
FROM days
