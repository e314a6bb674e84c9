SELECT anomaly_id, item_code, price_date, item_name, previous_median, current_median, pct_change,
       iqr_range, flagged_at, resolved, false AS added
FROM anomaly_log
UNION ALL
SELECT NULL, found.*, TIMESTAMP '2026-03-23', false, true
FROM {{ price_anomalies }} found
ANTI JOIN anomaly_log USING (item_code, price_date)
