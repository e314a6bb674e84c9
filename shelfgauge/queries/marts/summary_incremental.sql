WITH earlier AS {{ earlier_summary }}
SELECT *, false AS added FROM earlier
UNION ALL
SELECT *, true FROM {{ daily_price_summary }} ANTI JOIN earlier USING (item_code, price_date)
