WITH earlier AS (
    SELECT e.* EXCLUDE (parent_code),
           (SELECT min(t.parent_code) FROM index_tree t WHERE t.item_code = e.item_code)
               AS parent_code
    FROM {{ earlier_index }} e
)
SELECT *, false AS refreshed FROM earlier WHERE year_month <> '202512'
UNION ALL
SELECT n.* EXCLUDE (parent_code), earlier.parent_code, true
FROM {{ monthly_cpi_index }} n
LEFT JOIN earlier USING (year_month, item_code)
WHERE year_month = '202512'
