-- Per placed task: distinct machines of SCHEDULE rows, and whether any EVICT row exists.
SELECT job_id, task_index,
       CAST(count(DISTINCT machine_id) FILTER (WHERE event_type = 1) AS BIGINT) AS num_machines,
       bool_or(event_type = 2) AS was_evicted
FROM task_events GROUP BY job_id, task_index
HAVING count(DISTINCT machine_id) FILTER (WHERE event_type = 1) > 0
