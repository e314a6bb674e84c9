SELECT s.item_code AS kostat_item_code, s.item_name AS kostat_item_name,
       s.price_date, s.median_price, s.product_count,
       i.item_code AS cpi_item_code, i.item_name AS cpi_item_name, i.index_value AS cpi_index,
       i.year_month, m.kostat_code, m.ecos_code
FROM {{ mapping_pairs }} m
JOIN {{ daily_price_summary }} s ON s.item_code = m.kostat_code
JOIN {{ monthly_cpi_index }} i
  ON i.item_code = m.ecos_code AND i.year_month = strftime(s.price_date, '%Y%m')
