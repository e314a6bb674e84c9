WITH arrivals AS (
    SELECT 'KOSTAT' AS source, price_date AS covers, collected_at::DATE AS collected_on
    FROM raw_listings
    UNION ALL
    SELECT 'ECOS', try_strptime(time_period, '%Y%m')::DATE + 14, collected_at::DATE
    FROM raw_index
    WHERE regexp_full_match(time_period, '[0-9]{4}(0[1-9]|1[0-2])') AND time_period >= '0001'
)
SELECT source, covers,
       (min(collected_on) - covers)::INTEGER AS first_lag_days,
       (max(collected_on) - covers)::INTEGER AS last_lag_days,
       count(*) AS row_count,
       count(*) FILTER (collected_on > first_on) AS late_rows
FROM (SELECT *, min(collected_on) OVER (PARTITION BY source, covers) AS first_on FROM arrivals)
GROUP BY source, covers
