WITH gaps AS (
    SELECT *, strptime(year_month, '%Y%m') AS month_start
    FROM {{ monthly_inflation_gap }}
)
SELECT kostat_code, ecos_code,
       date_diff('month', a.month_start, b.month_start)::INTEGER AS lag_months,
       count(*) AS months,
       CASE WHEN count(DISTINCT a.price_change_pct) > 1 AND count(DISTINCT b.cpi_change_pct) > 1
            THEN corr(a.price_change_pct, b.cpi_change_pct)
       END AS correlation
FROM gaps a
JOIN gaps b USING (kostat_code, ecos_code)
WHERE lag_months BETWEEN 0 AND 3
GROUP BY kostat_code, ecos_code, lag_months
HAVING count(*) >= 6
