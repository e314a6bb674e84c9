WITH numbered AS (
    SELECT item_code, price_date, sale_price,
           row_number() OVER (product ORDER BY collected_at DESC, listing_id DESC) = 1 AS newest,
           count(DISTINCT api_call_id) OVER product AS runs,
           count(DISTINCT sale_price) OVER product AS prices
    FROM raw_listings
    WHERE sale_price > 0 AND product_id IS NOT NULL
    WINDOW product AS (PARTITION BY item_code, price_date, product_id)
)
SELECT item_code, price_date,
       count(*) AS listings,
       count(*) FILTER (newest) AS products,
       count(*) FILTER (newest AND runs > 1) AS across_runs,
       count(*) FILTER (newest AND prices > 1) AS conflicting,
       round_even(median(sale_price::DOUBLE), 0)::INTEGER AS median_all,
       round_even(median(sale_price::DOUBLE) FILTER (newest), 0)::INTEGER AS median_once
FROM numbered
GROUP BY item_code, price_date
HAVING listings > products
