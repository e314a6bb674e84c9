WITH newest AS {{ series_values }},
beneath AS (
    SELECT stat_code, item_code, weight, unnest(lineage) AS ancestor
    FROM {{ index_descent }}
    WHERE is_leaf AND weight > 0
),
rebuilt AS (
    SELECT stat_code, ancestor AS item_code, time_period,
           count(*) AS leaves,
           sum(weight)::DECIMAL(20, 2) AS leaf_weight,
           sum(weight::DOUBLE * data_value) / sum(weight) AS rebuilt_value
    FROM beneath
    JOIN newest USING (stat_code, item_code)
    WHERE ancestor <> beneath.item_code
    GROUP BY stat_code, ancestor, time_period
)
SELECT rebuilt.*, data_value AS published_value
FROM rebuilt
LEFT JOIN newest USING (stat_code, item_code, time_period)
