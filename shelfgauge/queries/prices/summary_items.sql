SELECT DISTINCT item_code, item_name
FROM {{ daily_price_summary }}
