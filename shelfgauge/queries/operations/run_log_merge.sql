WITH told AS {{ stream_run_state }}
SELECT * FROM run_log WHERE id NOT IN (SELECT id FROM told WHERE finished_at IS NOT NULL)
UNION ALL
SELECT * FROM told WHERE id NOT IN (SELECT id FROM run_log)
UNION ALL
SELECT id, r.source, r.endpoint, r.request_params, r.started_at,
       t.finished_at, t.status, t.records_fetched, t.error_message, t.http_status
FROM run_log r
JOIN told t USING (id)
WHERE t.finished_at IS NOT NULL
