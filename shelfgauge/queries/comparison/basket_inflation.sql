SELECT g.year_month,
       count(*) AS item_count,
       sum(weight)::DECIMAL(18, 2) AS total_weight,
       sum(weight * price_change_pct) / sum(weight) AS online_change_pct,
       sum(weight * cpi_change_pct) / sum(weight) AS official_change_pct
FROM {{ monthly_inflation_gap }} g
JOIN {{ monthly_cpi_index }} i ON i.item_code = g.ecos_code AND i.year_month = g.year_month
WHERE kostat_code = ecos_code AND weight > 0
GROUP BY g.year_month
