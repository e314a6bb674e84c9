WITH timed AS (
    SELECT *,
           CASE WHEN status = 'SUCCESS' AND finished_at >= started_at
                THEN date_diff('microsecond', started_at, finished_at) / 1e6
           END AS duration
    FROM run_log
)
SELECT source, strftime(started_at, '%Y%m') AS run_month,
       count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'RUNNING') AS running,
       coalesce(sum(records_fetched) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records,
       quantile_cont(duration, 0.5) AS median_seconds,
       quantile_cont(duration, 0.95) AS p95_seconds
FROM timed
GROUP BY source, run_month
