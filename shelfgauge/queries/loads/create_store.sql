SELECT 'raw_listings' AS table_name, strftime(price_date, '%Y%m') AS slice,
       count(*) AS row_count, count(DISTINCT api_call_id) AS run_count
FROM raw_listings
GROUP BY slice
UNION ALL SELECT 'raw_index', 'all', count(*), count(DISTINCT api_call_id) FROM raw_index
UNION ALL SELECT 'run_log', 'all', count(*), NULL FROM run_log
UNION ALL SELECT 'item_mapping', 'all', count(*), NULL FROM item_mapping
UNION ALL SELECT 'quality_log', 'all', count(*), NULL FROM quality_log
UNION ALL SELECT 'anomaly_log', 'all', count(*), NULL FROM anomaly_log
UNION ALL SELECT 'schema_baseline', 'all', count(*), NULL FROM schema_baseline
