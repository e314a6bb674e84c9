SELECT kostat_code, ecos_code, price_date, year_month, median_price, product_count, cpi_index
FROM {{ price_vs_cpi }}
