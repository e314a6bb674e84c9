SELECT item_code, price_date, product_count, median_price, min_price, max_price,
       (CASE WHEN median_discount > 0 THEN 100 * median_discount END)::DECIMAL(7, 1) AS discount_pct
FROM {{ daily_price_summary }}
QUALIFY price_date = max(price_date) OVER (PARTITION BY item_code)
