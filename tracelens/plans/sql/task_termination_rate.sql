-- Distinct tasks with an EVICT, FAIL or code-4 row, over all distinct tasks.
WITH t AS (SELECT count(DISTINCT (job_id, task_index)) AS total FROM task_events),
     k AS (SELECT count(DISTINCT (job_id, task_index)) AS killed FROM task_events WHERE event_type IN (2, 3, 4))
SELECT CAST(total AS BIGINT) AS total_tasks, CAST(killed AS BIGINT) AS killed_tasks,
       CASE WHEN total = 0 THEN NULL ELSE CAST(killed AS DOUBLE) / total * 100 END AS percentage
FROM t, k
