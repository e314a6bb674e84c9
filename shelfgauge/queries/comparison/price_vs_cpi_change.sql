WITH prices AS (
    SELECT item_code AS kostat_code, min(price_date) AS first_date, max(price_date) AS last_date,
           first(median_price ORDER BY price_date) AS first_price,
           last(median_price ORDER BY price_date) AS last_price
    FROM {{ daily_price_summary }}
    GROUP BY item_code
    HAVING count(*) >= 2
),
months AS (
    SELECT item_code AS ecos_code, min(year_month) AS first_month, max(year_month) AS last_month,
           first(index_value ORDER BY year_month) AS first_index,
           last(index_value ORDER BY year_month) AS last_index
    FROM {{ index_by_month }}
    GROUP BY item_code
    HAVING count(*) >= 2 AND first_index > 0
)
SELECT kostat_code, ecos_code, prices.* EXCLUDE (kostat_code), months.* EXCLUDE (ecos_code),
       (round_even(1000 * (last_price - first_price)::DOUBLE / first_price, 0)::BIGINT * 0.1)
           ::DECIMAL(16, 1) AS price_change_pct,
       (round_even((100000 * (last_index - first_index))::BIGINT / (100 * first_index)::BIGINT, 0)
           ::BIGINT * 0.1)::DECIMAL(16, 1) AS cpi_change_pct
FROM {{ mapping_pairs }}
JOIN prices USING (kostat_code)
JOIN months USING (ecos_code)
