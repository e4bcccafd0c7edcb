-- Per class (NULL kept): tasks with an EVICT row in the class over tasks seen in it.
SELECT scheduling_class,
       CAST(count(DISTINCT (job_id, task_index)) AS BIGINT) AS total_tasks,
       CAST(count(DISTINCT (job_id, task_index)) FILTER (WHERE event_type = 2) AS BIGINT) AS evicted_tasks,
       CAST(count(DISTINCT (job_id, task_index)) FILTER (WHERE event_type = 2) AS DOUBLE)
           / count(DISTINCT (job_id, task_index)) AS eviction_probability
FROM task_events GROUP BY scheduling_class
