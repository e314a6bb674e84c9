-- The index values of real calendar months.
SELECT *, try_strptime(year_month, '%Y%m')::DATE AS month_start
FROM {{ monthly_cpi_index }}
WHERE regexp_full_match(year_month, '[0-9]{4}(0[1-9]|1[0-2])') AND year_month >= '0001'
