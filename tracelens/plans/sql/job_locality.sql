-- Per job: SCHEDULE rows with a machine, distinct machines, and their ratio.
SELECT job_id, CAST(count(*) AS BIGINT) AS num_task_attempts, CAST(count(DISTINCT machine_id) AS BIGINT) AS num_machines,
       CAST(count(DISTINCT machine_id) AS DOUBLE) / count(*) AS locality_ratio
FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL GROUP BY job_id
