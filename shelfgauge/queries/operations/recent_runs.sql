SELECT rank_no, id, source, endpoint, status,
       coalesce(records_fetched, 0) AS records,
       started_at,
       (round_even(date_diff('microsecond', started_at, finished_at) / 100000, 0)::BIGINT * 0.1)
           ::DECIMAL(14, 1) AS duration_s,
       left(error_message, 100) AS error
FROM {{ run_history }}
WHERE rank_no <= 10
