-- The summary as it stood on 2026-02-01. The inner name hides the table from the included query.
WITH early AS (SELECT * FROM raw_listings WHERE collected_at < TIMESTAMP '2026-02-01')
SELECT *
FROM (WITH raw_listings AS (SELECT * FROM early) SELECT * FROM {{ daily_price_summary }})
