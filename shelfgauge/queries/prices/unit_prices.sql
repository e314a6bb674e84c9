WITH sizes AS (
    SELECT item_code, price_date, sale_price,
           regexp_extract(
               translate(nfc_normalize(product_name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ　', 'abcdefghijklmnopqrstuvwxyz '),
               '(?s)(?:^|[^0-9.,])([0-9]+(?:\.[0-9]+)?) *(kg|g|ml|l)($|[^a-wyz].*)',
               ['size', 'unit', 'rest']) AS found
    FROM raw_listings
    WHERE sale_price > 0
),
quantities AS (
    SELECT *, regexp_extract(found.rest, 'x *[0-9]+|[0-9]+팩|[0-9]+\+[0-9]+') AS mark,
           try_cast(found.size AS DOUBLE) * if(found.unit IN ('kg', 'l'), 1000, 1)
               * coalesce(list_sum(regexp_extract_all(mark, '[0-9]+')::DOUBLE[]), 1) AS quantity
    FROM sizes
),
priced AS (
    SELECT item_code, price_date, 100 * sale_price::DOUBLE / nullif(quantity, 0) AS unit_price,
           if(quantity > 0, if(found.unit IN ('kg', 'g'), 'g', 'ml'), 'none') AS unit
    FROM quantities
)
SELECT item_code, price_date, unit, count(*) AS listings,
       quantile_cont(unit_price, 0.25) AS p25_unit_price,
       quantile_cont(unit_price, 0.5) AS median_unit_price,
       quantile_cont(unit_price, 0.75) AS p75_unit_price
FROM priced
GROUP BY ALL
