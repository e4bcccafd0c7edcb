-- Per user (smallest non-NULL user of a job's task rows): jobs, tasks and share of CPU-seconds.
WITH owner AS (
    SELECT job_id, min("user") AS "user" FROM task_events GROUP BY job_id HAVING min("user") IS NOT NULL
),
tasks AS (SELECT DISTINCT job_id, task_index FROM task_events),
cpu AS (
    SELECT job_id, coalesce(sum(CAST(cpu_usage AS DOUBLE) * (end_time - start_time) / 1000000.0), 0.0) AS s
    FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id
),
per_user AS (
    SELECT o."user",
           count(*) AS num_jobs,
           (SELECT count(*) FROM tasks t JOIN owner o2 USING (job_id) WHERE o2."user" = o."user") AS num_tasks,
           coalesce(sum(c.s), 0.0) AS cpu_seconds
    FROM owner o LEFT JOIN cpu c USING (job_id) GROUP BY o."user"
)
SELECT "user", CAST(num_jobs AS BIGINT) AS num_jobs, CAST(num_tasks AS BIGINT) AS num_tasks, cpu_seconds,
       CASE WHEN (SELECT sum(cpu_seconds) FROM per_user) = 0 THEN NULL ELSE cpu_seconds / (SELECT sum(cpu_seconds) FROM per_user) END AS share
FROM per_user
