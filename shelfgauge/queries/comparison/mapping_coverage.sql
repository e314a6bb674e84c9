WITH items AS (
    SELECT s.item_code,
           count(DISTINCT price_date) AS price_days,
           count(DISTINCT ecos_code) AS mappings,
           count(DISTINCT price_date) FILTER (i.item_code IS NOT NULL) AS matched_days
    FROM {{ daily_price_summary }} s
    LEFT JOIN {{ mapping_pairs }} ON kostat_code = s.item_code
    LEFT JOIN {{ monthly_cpi_index }} i
      ON i.item_code = ecos_code AND i.year_month = strftime(price_date, '%Y%m')
    GROUP BY s.item_code
)
SELECT *,
       CASE WHEN mappings = 0 THEN 'UNMAPPED'
            WHEN matched_days = 0 THEN 'NO_INDEX'
            WHEN matched_days = price_days THEN 'FULL'
            ELSE 'PARTIAL'
       END AS coverage
FROM items
