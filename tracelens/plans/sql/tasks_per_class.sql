-- Task event rows per non-NULL scheduling class.
SELECT scheduling_class, CAST(count(*) AS BIGINT) AS num_tasks
FROM task_events WHERE scheduling_class IS NOT NULL GROUP BY scheduling_class
