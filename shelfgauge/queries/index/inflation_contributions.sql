WITH nodes AS (SELECT * FROM {{ index_descent }} WHERE state = 'ROOTED'),
months AS (
    SELECT *, try_cast(time_period AS INTEGER) AS number
    FROM {{ series_values }}
    WHERE data_value > 0 AND time_period >= '0001'
      AND regexp_full_match(time_period, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT n.stat_code, n.item_code, now.time_period AS year_month, root.item_code AS root_code,
       now.data_value AS index_value, ago.data_value AS year_ago_value,
       100 * (index_value - year_ago_value)::DOUBLE / year_ago_value AS inflation_pct,
       CASE WHEN n.weight > 0 AND root.weight > 0
            THEN 100 * n.weight::DOUBLE * (index_value - year_ago_value) / root.weight / base.data_value
       END AS contribution_points
FROM nodes n
JOIN nodes root ON root.stat_code = n.stat_code AND root.item_code = n.lineage[1]
JOIN months now ON now.stat_code = n.stat_code AND now.item_code = n.item_code
JOIN months ago ON ago.stat_code = n.stat_code AND ago.item_code = n.item_code
    AND ago.number = now.number - 100
LEFT JOIN months base ON base.stat_code = n.stat_code AND base.item_code = root.item_code
    AND base.number = ago.number
