SELECT check_name, status, metric_value, threshold, details, checked_at
FROM quality_log
QUALIFY row_number() OVER (PARTITION BY check_name ORDER BY checked_at DESC, check_id DESC) = 1
