WITH history AS (
    SELECT stat_code, item_code1 AS item_code, time_period, collected_at, data_value,
           row_number() OVER ordered AS version_no,
           data_value <> lag(data_value) OVER ordered AS revised
    FROM raw_index
    WHERE item_code1 IS NOT NULL AND data_value IS NOT NULL
    WINDOW ordered AS (
        PARTITION BY stat_code, item_code1, time_period ORDER BY collected_at, api_call_id, index_id
    )
)
SELECT stat_code, item_code, time_period,
       count(*) AS versions,
       count(*) FILTER (revised) AS revisions,
       arg_min(data_value, version_no) AS first_value,
       arg_max(data_value, version_no) AS latest_value,
       (latest_value - first_value)::DECIMAL(11, 2) AS net_change,
       max(collected_at) FILTER (revised) AS last_revised_at
FROM history
GROUP BY stat_code, item_code, time_period
HAVING revisions > 0
