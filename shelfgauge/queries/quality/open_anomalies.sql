SELECT (row_number() OVER (ORDER BY flagged_at DESC, item_code, price_date, anomaly_id))::INTEGER
           AS rank_no,
       anomaly_id, item_code, price_date, item_name, previous_median, current_median, pct_change,
       iqr_range, flagged_at
FROM anomaly_log
WHERE NOT resolved
QUALIFY rank_no <= 50
