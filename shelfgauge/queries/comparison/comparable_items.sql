SELECT kostat_code, ecos_code, kostat_name, ecos_name
FROM {{ mapping_pairs }}
WHERE kostat_code IN (SELECT item_code FROM raw_listings WHERE sale_price > 0)
  AND ecos_code IN (SELECT item_code1 FROM raw_index WHERE data_value IS NOT NULL)
