WITH prices AS (
    SELECT item_code, date_trunc('month', price_date)::DATE AS month_start,
           median(median_price::DOUBLE) AS price
    FROM {{ daily_price_summary }}
    GROUP BY ALL
),
points AS (
    SELECT kostat_code, ecos_code, year_month, i.month_start, price, index_value
    FROM {{ mapping_pairs }}
    JOIN prices ON prices.item_code = kostat_code
    JOIN {{ index_by_month }} i ON i.item_code = ecos_code AND i.month_start = prices.month_start
    WHERE index_value > 0
)
SELECT kostat_code, ecos_code, c.year_month, c.price AS month_price, c.index_value AS cpi_index,
       100 * (c.price - p.price) / p.price AS price_change_pct,
       (10000 * (c.index_value - p.index_value))::BIGINT / (100 * p.index_value)::BIGINT
           AS cpi_change_pct,
       price_change_pct - cpi_change_pct AS gap_points
FROM points c
JOIN points p USING (kostat_code, ecos_code)
WHERE p.month_start = c.month_start - INTERVAL 1 MONTH
