WITH late_listings AS (
    SELECT item_code, price_date, count(*) AS late_rows
    FROM raw_listings
    WHERE collected_at >= TIMESTAMP '2026-02-01' AND sale_price > 0
    GROUP BY ALL
),
late_versions AS (
    SELECT item_code1 AS item_code, time_period AS year_month, count(*) AS late_rows
    FROM raw_index
    WHERE collected_at >= TIMESTAMP '2026-02-01' AND data_value IS NOT NULL
    GROUP BY ALL
)
SELECT 'daily_price_summary' AS mart, item_code, price_date::VARCHAR AS period, late_rows,
       o.median_price::DECIMAL(12, 2) AS old_value, n.median_price::DECIMAL(12, 2) AS new_value
FROM late_listings
JOIN {{ earlier_summary }} o USING (item_code, price_date)
JOIN {{ daily_price_summary }} n USING (item_code, price_date)
UNION ALL
SELECT 'monthly_cpi_index', item_code, year_month, late_rows, o.index_value, n.index_value
FROM late_versions
JOIN {{ earlier_index }} o USING (item_code, year_month)
JOIN {{ monthly_cpi_index }} n USING (item_code, year_month)
