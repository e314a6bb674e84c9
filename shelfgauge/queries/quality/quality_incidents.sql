WITH ordered AS (
    SELECT *,
           lead(checked_at) OVER history AS next_at,
           row_number() OVER history AS result_no
    FROM quality_log
    WINDOW history AS (PARTITION BY check_name ORDER BY checked_at, check_id)
),
bad AS (
    SELECT *, result_no - row_number() OVER (PARTITION BY check_name ORDER BY result_no) AS incident
    FROM ordered
    WHERE status IN ('WARN', 'FAIL')
)
SELECT check_name,
       first(check_id ORDER BY result_no) AS first_check_id,
       min(checked_at) AS started_at,
       max(checked_at) AS last_seen_at,
       last(next_at ORDER BY result_no) AS recovered_at,
       count(*) AS results,
       count(*) FILTER (status = 'FAIL') AS failures
FROM bad
GROUP BY check_name, incident
