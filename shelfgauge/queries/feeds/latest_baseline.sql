SELECT source, check_type, baseline_id, baseline_value, checked_at, drift_detected, drift_details
FROM schema_baseline
QUALIFY row_number() OVER (
    PARTITION BY source, check_type ORDER BY checked_at DESC, baseline_id DESC
) = 1
