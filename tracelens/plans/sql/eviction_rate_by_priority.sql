-- Per priority: tasks with an EVICT row at it over tasks seen at it.
SELECT priority,
       CAST(count(DISTINCT (job_id, task_index)) AS BIGINT) AS total_tasks,
       CAST(count(DISTINCT (job_id, task_index)) FILTER (WHERE event_type = 2) AS BIGINT) AS evicted_tasks,
       CAST(count(DISTINCT (job_id, task_index)) FILTER (WHERE event_type = 2) AS DOUBLE)
           / count(DISTINCT (job_id, task_index)) AS eviction_probability
FROM task_events GROUP BY priority
