-- Mean distinct machines per placed task, evicted against not evicted.
WITH p AS (
    SELECT job_id, task_index,
           count(DISTINCT machine_id) FILTER (WHERE event_type = 1) AS m,
           bool_or(event_type = 2) AS was_evicted
    FROM task_events GROUP BY job_id, task_index
)
SELECT was_evicted, CAST(count(*) AS BIGINT) AS num_tasks, avg(CAST(m AS DOUBLE)) AS avg_machines_per_task
FROM p WHERE m > 0 GROUP BY was_evicted
