SELECT (row_number() OVER (ORDER BY started_at DESC, id))::INTEGER AS rank_no,
       id, source, endpoint, status, records_fetched, started_at, finished_at,
       round(date_diff('microsecond', started_at, finished_at) * 0.000001)::BIGINT AS duration_s,
       error_message
FROM run_log
QUALIFY rank_no <= 50
