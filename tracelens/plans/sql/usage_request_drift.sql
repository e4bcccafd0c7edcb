-- Per job: mean used/requested CPU in the first and last quarter of its usage span, and the difference.
WITH req AS (
    SELECT job_id, task_index, cpu_request FROM (
        SELECT job_id, task_index, CAST(cpu_request AS DOUBLE) AS cpu_request,
               row_number() OVER (PARTITION BY job_id, task_index ORDER BY time, cpu_request, memory_request) AS rn
        FROM task_events WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL
    ) WHERE rn = 1 AND cpu_request > 0
),
span AS (SELECT job_id, min(start_time) AS j0, max(start_time) AS j1 FROM task_usage GROUP BY job_id),
pts AS (
    SELECT u.job_id, u.start_time, CAST(u.cpu_usage AS DOUBLE) / r.cpu_request AS used, s.j0, s.j1,
           CAST(s.j1 - s.j0 AS DOUBLE) / 4.0 AS q
    FROM task_usage u JOIN req r USING (job_id, task_index) JOIN span s USING (job_id)
    WHERE u.cpu_usage IS NOT NULL AND s.j1 > s.j0
),
per_job AS (
    SELECT job_id, CAST(count(*) AS BIGINT) AS num_windows,
           avg(used) FILTER (WHERE start_time < j0 + q) AS early_ratio,
           avg(used) FILTER (WHERE start_time >= j1 - q) AS late_ratio
    FROM pts GROUP BY job_id
)
SELECT job_id, num_windows, early_ratio, late_ratio, late_ratio - early_ratio AS drift
FROM per_job WHERE early_ratio IS NOT NULL AND late_ratio IS NOT NULL
