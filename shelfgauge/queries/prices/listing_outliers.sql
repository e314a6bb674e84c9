WITH fences AS (
    SELECT item_code, price_date,
           p25_price - 2 * (p75_price - p25_price)::BIGINT AS low_fence,
           p75_price + 2 * (p75_price - p25_price)::BIGINT AS high_fence
    FROM {{ daily_price_summary }}
    WHERE p75_price > p25_price
)
SELECT listing_id, item_code, price_date, product_id, sale_price, low_fence, high_fence,
       CASE WHEN sale_price < low_fence THEN 'LOW' ELSE 'HIGH' END AS side
FROM raw_listings
JOIN fences USING (item_code, price_date)
WHERE sale_price > 0 AND (sale_price < low_fence OR sale_price > high_fence)
