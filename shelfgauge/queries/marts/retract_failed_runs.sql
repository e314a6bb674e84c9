-- The inner names hide the raw tables from the included queries.
WITH failed AS (SELECT id FROM run_log WHERE status = 'FAILED'),
listings AS (SELECT *, api_call_id IN (FROM failed) AS removed FROM raw_listings),
versions AS (SELECT *, api_call_id IN (FROM failed) AS removed FROM raw_index),
touched_days AS (
    SELECT item_code, price_date, count(*) FILTER (removed) AS removed_rows,
           count(*) FILTER (NOT removed) AS remaining_rows
    FROM listings
    WHERE sale_price > 0
    GROUP BY ALL
    HAVING removed_rows > 0
),
touched_months AS (
    SELECT item_code1 AS item_code, time_period AS year_month,
           count(*) FILTER (removed) AS removed_rows, count(*) FILTER (NOT removed) AS remaining_rows
    FROM versions
    WHERE item_code1 IS NOT NULL AND data_value IS NOT NULL
    GROUP BY ALL
    HAVING removed_rows > 0
)
SELECT 'daily_price_summary' AS mart, item_code, price_date::VARCHAR AS period, removed_rows,
       remaining_rows, o.median_price::DECIMAL(12, 2) AS old_value,
       n.median_price::DECIMAL(12, 2) AS new_value
FROM touched_days
JOIN {{ daily_price_summary }} o USING (item_code, price_date)
LEFT JOIN (WITH raw_listings AS (FROM listings WHERE NOT removed) FROM {{ daily_price_summary }}) n
    USING (item_code, price_date)
UNION ALL
SELECT 'monthly_cpi_index', item_code, year_month, removed_rows, remaining_rows,
       o.index_value, n.index_value
FROM touched_months
JOIN {{ monthly_cpi_index }} o USING (item_code, year_month)
LEFT JOIN (WITH raw_index AS (FROM versions WHERE NOT removed) FROM {{ monthly_cpi_index }}) n
    USING (item_code, year_month)
