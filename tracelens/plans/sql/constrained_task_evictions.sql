-- Eviction probability of tasks with and without placement constraints.
WITH t AS (SELECT job_id, task_index, bool_or(event_type = 2) AS evicted FROM task_events GROUP BY 1, 2),
c AS (SELECT DISTINCT job_id, task_index FROM task_constraints),
f AS (
    SELECT t.evicted, c.job_id IS NOT NULL AS has_constraints
    FROM t LEFT JOIN c ON c.job_id = t.job_id AND c.task_index = t.task_index
)
SELECT has_constraints, CAST(count(*) AS BIGINT) AS total_tasks, CAST(count(*) FILTER (WHERE evicted) AS BIGINT) AS evicted_tasks,
       CAST(count(*) FILTER (WHERE evicted) AS DOUBLE) / count(*) AS eviction_probability
FROM f GROUP BY has_constraints
