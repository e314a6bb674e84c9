SELECT strftime(price_date, '%Y%m') AS price_month,
       price_month < '202504' AS expired,
       count(*) AS rows_before,
       count(*) FILTER (price_date >= DATE '2025-04-01') AS rows_after,
       count(DISTINCT (item_code, price_date)) FILTER (sale_price > 0) AS summary_rows
FROM raw_listings
GROUP BY price_month
