SELECT kostat_code, ecos_code, price_date, median_price,
       time_period AS known_month, data_value AS known_index, collected_at AS known_at
FROM {{ mapping_pairs }}
JOIN {{ daily_price_summary }} s ON s.item_code = kostat_code
LEFT JOIN raw_index
  ON item_code1 = ecos_code
 AND data_value IS NOT NULL
 AND regexp_full_match(time_period, '[0-9]{4}(0[1-9]|1[0-2])')
 AND time_period BETWEEN '0001' AND strftime(price_date, '%Y%m')
 AND collected_at::DATE <= price_date
QUALIFY row_number() OVER (
    PARTITION BY kostat_code, ecos_code, price_date
    ORDER BY time_period DESC, collected_at DESC, api_call_id DESC, index_id DESC
) = 1
