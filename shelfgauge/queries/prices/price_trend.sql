SELECT item_code, price_date,
       (row_number() OVER (PARTITION BY item_code ORDER BY price_date))::INTEGER AS point_no,
       * EXCLUDE (item_code, price_date, item_name)
FROM {{ daily_price_summary }}
