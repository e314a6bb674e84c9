WITH prices AS {{ daily_price_summary }},
months AS {{ index_by_month }},
pairs AS (
    SELECT kostat_code, ecos_code
    FROM {{ mapping_pairs }}
    WHERE kostat_code IN (SELECT item_code FROM prices)
      AND ecos_code IN (SELECT item_code FROM months)
)
SELECT pairs.*, 'PRICE' AS series, price_date AS point_date,
       median_price::DECIMAL(12, 2) AS point_value
FROM pairs
JOIN prices ON item_code = kostat_code
UNION ALL
SELECT pairs.*, 'CPI', month_start + 14, index_value
FROM pairs
JOIN months ON item_code = ecos_code
