SELECT DISTINCT price_date
FROM raw_listings
WHERE sale_price > 0
ORDER BY price_date DESC
LIMIT 2
