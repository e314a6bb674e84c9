SELECT stat_code, item_code1 AS item_code, time_period, data_value
FROM raw_index
WHERE data_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stat_code, item_code1, time_period
    ORDER BY collected_at DESC, api_call_id DESC, index_id DESC
) = 1
