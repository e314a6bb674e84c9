SELECT id, source, started_at, records_fetched
FROM {{ run_history }}
WHERE status = 'SUCCESS'
