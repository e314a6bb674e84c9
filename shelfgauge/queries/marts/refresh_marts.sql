WITH mart_keys AS (
    SELECT 'daily_price_summary' AS mart, min(collected_at) AS first_seen,
           price_date = DATE '2026-01-04' AS forced
    FROM raw_listings
    WHERE sale_price > 0
    GROUP BY item_code, price_date
    UNION ALL
    SELECT 'monthly_cpi_index', min(collected_at), time_period = '202512'
    FROM raw_index
    WHERE item_code1 IS NOT NULL AND data_value IS NOT NULL
    GROUP BY item_code1, time_period
),
counts AS (
    SELECT mart,
           count(*) FILTER (first_seen < TIMESTAMP '2026-02-01') AS early,
           count(*) FILTER (forced) AS rewritten,
           count(first_seen) AS total
    FROM (VALUES ('daily_price_summary'), ('monthly_cpi_index')) marts (mart)
    LEFT JOIN mart_keys USING (mart)
    GROUP BY mart
)
SELECT unnest([1, 2, 3, 4]) AS pass_no, mart,
       unnest([early, total - early, 0, rewritten]) AS rows_written,
       unnest([early, total, total, total]) AS rows_total
FROM counts
