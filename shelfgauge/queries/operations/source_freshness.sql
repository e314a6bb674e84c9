SELECT 'KOSTAT' AS source, max(price_date)::VARCHAR AS latest,
       (DATE '2026-03-23' - max(price_date))::INTEGER AS age_days
FROM raw_listings
UNION ALL
SELECT 'ECOS', max(time_period), NULL
FROM raw_index
