-- Scheduling waits per class of the SUBMIT, split by whether the task has placement constraints.
WITH rows AS (SELECT DISTINCT * FROM task_events),
seq AS (
    SELECT job_id, task_index, scheduling_class, time, event_type,
           lead(event_type) OVER w AS next_type, lead(time) OVER w AS next_time
    FROM rows WHERE event_type IN (0, 1)
    WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time, event_type, machine_id NULLS FIRST, scheduling_class NULLS FIRST)
),
waits AS (
    SELECT job_id, task_index, scheduling_class, next_time - time AS wait
    FROM seq WHERE event_type = 0 AND time > 0 AND next_type = 1
),
constrained AS (SELECT DISTINCT job_id, task_index FROM task_constraints)
SELECT w.scheduling_class, c.job_id IS NOT NULL AS has_constraints, CAST(count(*) AS BIGINT) AS num_waits,
       avg(CAST(w.wait AS DOUBLE)) / 1000000.0 AS mean_wait_seconds, max(w.wait) AS max_wait
FROM waits w LEFT JOIN constrained c ON c.job_id = w.job_id AND c.task_index = w.task_index
GROUP BY 1, 2
