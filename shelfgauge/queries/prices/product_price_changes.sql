WITH daily AS (
    SELECT item_code, product_id, price_date, sale_price AS new_price
    FROM raw_listings
    WHERE sale_price > 0 AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_code, product_id, price_date ORDER BY collected_at DESC, listing_id DESC
    ) = 1
),
steps AS (
    SELECT *,
           lag(price_date) OVER history AS previous_date,
           lag(new_price) OVER history AS old_price,
           min(price_date) OVER history AS first_date
    FROM daily
    WINDOW history AS (PARTITION BY item_code, product_id ORDER BY price_date)
)
SELECT item_code, product_id, price_date, previous_date, old_price, new_price,
       (price_date - coalesce(lag(price_date) OVER changes, first_date))::INTEGER AS days_held
FROM steps
WHERE old_price <> new_price
WINDOW changes AS (PARTITION BY item_code, product_id ORDER BY price_date)
