SELECT *, false AS refreshed FROM {{ earlier_summary }} WHERE price_date <> DATE '2026-01-04'
UNION ALL
SELECT *, true FROM {{ daily_price_summary }} WHERE price_date = DATE '2026-01-04'
