WITH starts AS (
    SELECT * FROM run_events WHERE event_type = 'START'
    QUALIFY row_number() OVER (PARTITION BY api_call_id ORDER BY event_at, event_id) = 1
),
finishes AS (
    SELECT * FROM run_events WHERE event_type IN ('SUCCESS', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY api_call_id ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT api_call_id AS id, s.source, s.endpoint, s.request_params,
       s.event_at AS started_at,
       f.event_at AS finished_at,
       coalesce(f.event_type, 'RUNNING') AS status,
       if(f.event_type = 'SUCCESS', coalesce(f.records_fetched, 0), 0) AS records_fetched,
       if(f.event_type = 'FAILED', f.error_message, NULL) AS error_message,
       if(f.event_type = 'SUCCESS', coalesce(f.http_status, 200), f.http_status) AS http_status
FROM starts s
FULL JOIN finishes f USING (api_call_id)
