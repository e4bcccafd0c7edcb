-- Distinct tasks per non-NULL scheduling class.
SELECT scheduling_class, CAST(count(DISTINCT (job_id, task_index)) AS BIGINT) AS num_tasks
FROM task_events WHERE scheduling_class IS NOT NULL GROUP BY scheduling_class
