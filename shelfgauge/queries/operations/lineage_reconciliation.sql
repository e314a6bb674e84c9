WITH mentions AS (
    SELECT id AS api_call_id, 'log' AS origin FROM run_log
    UNION ALL
    SELECT api_call_id, 'listings' FROM raw_listings
    UNION ALL
    SELECT api_call_id, 'index' FROM raw_index
),
counts AS (
    SELECT api_call_id,
           count(*) FILTER (origin = 'listings') AS listing_rows,
           count(*) FILTER (origin = 'index') AS index_rows
    FROM mentions
    GROUP BY api_call_id
)
SELECT api_call_id, status, records_fetched, listing_rows, index_rows,
       CASE WHEN id IS NULL THEN 'UNLOGGED'
            WHEN status = 'SUCCESS' AND coalesce(records_fetched, 0) = listing_rows + index_rows
                THEN 'MATCH'
            WHEN status = 'SUCCESS' THEN 'MISMATCH'
            WHEN listing_rows + index_rows > 0 THEN 'LEFTOVER'
            ELSE 'EMPTY'
       END AS verdict
FROM counts
LEFT JOIN run_log ON id = api_call_id
