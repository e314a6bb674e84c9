SELECT check_id, check_name,
       row_number() OVER (PARTITION BY check_name ORDER BY checked_at, check_id) AS point_no,
       status, metric_value, checked_at
FROM quality_log
WHERE metric_value IS NOT NULL
