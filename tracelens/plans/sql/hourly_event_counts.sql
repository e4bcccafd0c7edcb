-- Task events per span hour (-1 before the span) and code.
SELECT CAST(CASE WHEN time >= 600000000 THEN floor((time - 600000000) / 3600000000) ELSE -1 END AS INTEGER) AS hour,
       event_type, CAST(count(*) AS BIGINT) AS num_events,
       CAST(count(DISTINCT (job_id, task_index)) AS BIGINT) AS num_tasks,
       CAST(count(DISTINCT job_id) AS BIGINT) AS num_jobs
FROM task_events GROUP BY 1, 2
