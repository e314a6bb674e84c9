WITH days AS (
    SELECT price_date, price_date = max(price_date) OVER () AS is_current
    FROM {{ latest_two_dates }}
),
shelves AS (
    SELECT item_code, product_id, is_current, sale_price
    FROM raw_listings
    JOIN days USING (price_date)
    WHERE sale_price > 0 AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_code, product_id, price_date ORDER BY collected_at DESC, listing_id DESC
    ) = 1
),
products AS (
    SELECT item_code, p.sale_price AS old_price, c.sale_price AS new_price
    FROM (SELECT * FROM shelves WHERE NOT is_current) p
    FULL JOIN (SELECT * FROM shelves WHERE is_current) c USING (item_code, product_id)
)
SELECT item_code, price_date, pct_change,
       count(new_price / old_price) AS matched,
       count(new_price) - matched AS arrived,
       count(old_price) - matched AS departed,
       100 * (geomean(new_price / old_price) - 1) AS matched_change_pct,
       CASE WHEN avg(ln(new_price / old_price)) / ln(current_median / previous_median) >= 0.5
            THEN 'REPRICING'
            WHEN count(old_price) > 0 AND count(new_price) > 0 THEN 'ASSORTMENT'
            ELSE 'UNKNOWN'
       END AS cause
FROM {{ price_anomalies }}
LEFT JOIN products USING (item_code)
GROUP BY item_code, price_date, pct_change, current_median, previous_median
