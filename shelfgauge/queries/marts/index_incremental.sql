WITH earlier AS {{ earlier_index }}
SELECT * EXCLUDE (parent_code), false AS added FROM earlier
UNION ALL
SELECT * EXCLUDE (parent_code), true
FROM {{ monthly_cpi_index }}
ANTI JOIN earlier USING (year_month, item_code)
