-- Rows of each trace table.
SELECT 'machine_events' AS table_name, CAST(count(*) AS BIGINT) AS num_rows FROM machine_events
UNION ALL SELECT 'machine_attributes', count(*) FROM machine_attributes
UNION ALL SELECT 'job_events', count(*) FROM job_events
UNION ALL SELECT 'task_events', count(*) FROM task_events
UNION ALL SELECT 'task_usage', count(*) FROM task_usage
UNION ALL SELECT 'task_constraints', count(*) FROM task_constraints
