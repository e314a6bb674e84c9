-- The first entry of each code pair.
SELECT *
FROM item_mapping
QUALIFY row_number() OVER (PARTITION BY kostat_code, ecos_code ORDER BY mapping_id) = 1
