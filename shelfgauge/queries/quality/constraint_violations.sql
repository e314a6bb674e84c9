WITH listing_rules AS (
    SELECT count(*) FILTER (
               collected_at IS NULL OR item_code IS NULL OR price_date IS NULL
               OR api_call_id IS NULL
           ) AS required_null,
           count(*) FILTER (length(item_code) > 10) AS item_code_length,
           count(*) FILTER (length(item_name) > 100) AS item_name_length,
           count(*) FILTER (length(product_id) > 30) AS product_id_length,
           count(*) FILTER (id IS NULL) AS unknown_run
    FROM raw_listings
    LEFT JOIN run_log ON id = api_call_id
),
versions AS (
    SELECT *,
           item_code1 IS NOT NULL AND data_value IS NOT NULL AS feeds_mart,
           row_number() OVER (PARTITION BY stat_code, item_code1, time_period, api_call_id) AS nth
    FROM raw_index
),
index_rules AS (
    SELECT count(*) FILTER (
               collected_at IS NULL OR stat_code IS NULL OR time_period IS NULL
               OR api_call_id IS NULL
           ) AS required_null,
           count(*) FILTER (
               greatest(length(stat_code), length(item_code1), length(item_code2),
                        length(item_code3), length(item_code4)) > 20
               OR length(time_period) > 10
           ) AS code_length,
           count(*) FILTER (
               greatest(length(stat_name), length(item_name1), length(item_name2),
                        length(item_name3), length(item_name4)) > 200
               OR length(unit_name) > 50
           ) AS name_length,
           count(*) FILTER (item_code1 IS NOT NULL AND nth > 1) AS duplicate_key,
           count(*) FILTER (id IS NULL) AS unknown_run,
           count(*) FILTER (feeds_mart AND item_name1 IS NULL) AS mart_name_null,
           count(*) FILTER (feeds_mart AND abs(weight) >= 1000000) AS mart_weight_overflow,
           count(*) FILTER (feeds_mart AND length(time_period) > 6) AS mart_period_length
    FROM versions
    LEFT JOIN run_log ON id = api_call_id
)
SELECT 'raw_listings' AS table_name, *
FROM (UNPIVOT listing_rules ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'raw_index', *
FROM (UNPIVOT index_rules ON COLUMNS(*) INTO NAME rule VALUE violations)
