-- Per job: distinct tasks placed and distinct machines used.
SELECT job_id, CAST(count(DISTINCT task_index) AS BIGINT) AS num_tasks, CAST(count(DISTINCT machine_id) AS BIGINT) AS num_machines
FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL GROUP BY job_id
