-- Distinct jobs and tasks that ever saw each terminal code.
WITH codes AS (SELECT CAST(c AS INTEGER) AS event_type FROM range(2, 7) t(c)),
jobs AS (
    SELECT 'job' AS entity, c.event_type,
           (SELECT count(DISTINCT job_id) FROM job_events j WHERE j.event_type = c.event_type) AS n,
           (SELECT count(DISTINCT job_id) FROM job_events) AS total
    FROM codes c
),
tasks AS (
    SELECT 'task' AS entity, c.event_type,
           (SELECT count(DISTINCT (job_id, task_index)) FROM task_events t WHERE t.event_type = c.event_type) AS n,
           (SELECT count(DISTINCT (job_id, task_index)) FROM task_events) AS total
    FROM codes c
)
SELECT entity, event_type, CAST(n AS BIGINT) AS num_entities, CAST(total AS BIGINT) AS total_entities,
       CASE WHEN total = 0 THEN NULL ELSE CAST(n AS DOUBLE) / total * 100 END AS percentage
FROM (SELECT * FROM jobs UNION ALL SELECT * FROM tasks)
