-- Least-squares line of memory over time per placement with three measurements.
WITH placed AS (
    {placement_history}
),
usage AS (
    SELECT DISTINCT * FROM task_usage WHERE end_time > start_time AND canonical_memory_usage IS NOT NULL
),
points AS (
    SELECT p.job_id, p.task_index, p.start_time, p.outcome,
           (u.start_time - p.start_time) / 3600000000.0 AS x, CAST(u.canonical_memory_usage AS DOUBLE) AS y
    FROM placed p JOIN usage u
      ON u.job_id = p.job_id AND u.task_index = p.task_index AND u.machine_id = p.machine_id
     AND u.start_time >= p.start_time AND (p.end_time IS NULL OR u.start_time < p.end_time)
),
lines AS (
    SELECT job_id, task_index, start_time, outcome, count(*) AS num_rows,
           CASE WHEN max(x) > min(x) THEN covar_pop(y, x) / var_pop(x) END AS growth_per_hour,
           CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN pow(corr(y, x), 2) END AS r2,
           avg(x) AS mx, avg(y) AS my, max(x) AS last
    FROM points GROUP BY job_id, task_index, start_time, outcome
)
SELECT job_id, task_index, start_time, outcome, num_rows, growth_per_hour, r2,
       my + growth_per_hour * (last + 24 - mx) AS memory_next_day, memory_request
FROM lines LEFT JOIN (SELECT job_id, task_index, memory_request FROM ({task_requests})) USING (job_id, task_index)
WHERE num_rows >= 3
