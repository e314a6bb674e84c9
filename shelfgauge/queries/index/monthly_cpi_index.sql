SELECT time_period AS year_month, item_code1 AS item_code, item_name1 AS item_name,
       data_value AS index_value, TRY_CAST(weight AS DECIMAL(8, 2)) AS weight,
       NULL::VARCHAR AS parent_code
FROM raw_index
WHERE data_value IS NOT NULL AND item_code1 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY time_period, item_code1 ORDER BY collected_at DESC, api_call_id DESC, index_id DESC
) = 1
