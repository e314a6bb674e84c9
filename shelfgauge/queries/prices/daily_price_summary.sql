WITH days AS (
    SELECT item_code, price_date,
           max(item_name) AS item_name,
           count(*) AS n,
           sum(sale_price) AS total,
           min(sale_price) AS min_price,
           max(sale_price) AS max_price,
           quantile_cont(sale_price::DOUBLE, [0.25, 0.5, 0.75]) AS q,
           quantile_cont(1 - discount_price::DOUBLE / sale_price, 0.5) AS discount
    FROM raw_listings
    WHERE sale_price > 0
    GROUP BY item_code, price_date
)
SELECT item_code, price_date, item_name,
       n AS product_count,
       round_even(q[2], 0)::INTEGER AS median_price,
       (((200 * total + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(12, 2) AS mean_price,
       min_price, max_price,
       round_even(q[1], 0)::INTEGER AS p25_price,
       round_even(q[3], 0)::INTEGER AS p75_price,
       TRY_CAST(round(discount::DECIMAL(25, 14), 2) AS DECIMAL(5, 2)) AS median_discount
FROM days
