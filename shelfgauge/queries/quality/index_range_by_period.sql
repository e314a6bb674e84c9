SELECT stat_code, time_period,
       count(data_value) AS value_count,
       count(*) FILTER (data_value NOT BETWEEN 30 AND 250) AS outliers,
       min(data_value) AS min_value,
       max(data_value) AS max_value,
       CASE WHEN value_count = 0 THEN 'FAIL' WHEN outliers = 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM raw_index
GROUP BY stat_code, time_period
