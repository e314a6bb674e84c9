WITH prices AS (
    SELECT item_code, product_id, date_trunc('month', price_date) AS month_start,
           median(sale_price::DOUBLE) AS price
    FROM raw_listings
    WHERE sale_price > 0 AND product_id IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT c.item_code, strftime(c.month_start, '%Y%m') AS year_month,
           count(*) AS products, count(p.price) AS matched, exp(avg(ln(c.price / p.price))) AS link
    FROM prices c
    LEFT JOIN prices p
      ON p.item_code = c.item_code
     AND p.product_id = c.product_id
     AND p.month_start = c.month_start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *,
       100 * product(coalesce(link, 1)) OVER (PARTITION BY item_code ORDER BY year_month)
           AS chained_index
FROM links
