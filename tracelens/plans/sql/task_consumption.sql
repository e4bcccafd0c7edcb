-- Mean CPU and canonical memory usage per task; tasks with either mean NULL dropped.
SELECT * FROM (
    SELECT job_id, task_index, avg(CAST(cpu_usage AS DOUBLE)) AS avg_cpu_usage,
           avg(CAST(canonical_memory_usage AS DOUBLE)) AS avg_memory_usage
    FROM task_usage GROUP BY job_id, task_index
) WHERE avg_cpu_usage IS NOT NULL AND avg_memory_usage IS NOT NULL
