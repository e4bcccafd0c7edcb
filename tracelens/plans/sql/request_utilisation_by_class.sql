-- Per task class (smallest non-NULL), mean used/requested CPU and memory and tasks over their CPU request.
WITH req AS (
    SELECT job_id, task_index, cpu_request, memory_request FROM (
        SELECT job_id, task_index, CAST(cpu_request AS DOUBLE) AS cpu_request, CAST(memory_request AS DOUBLE) AS memory_request,
               row_number() OVER (PARTITION BY job_id, task_index ORDER BY time, cpu_request, memory_request) AS rn
        FROM task_events WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL
    ) WHERE rn = 1
),
use AS (
    SELECT * FROM (
        SELECT job_id, task_index, avg(CAST(cpu_usage AS DOUBLE)) AS avg_cpu_usage,
               avg(CAST(canonical_memory_usage AS DOUBLE)) AS avg_memory_usage
        FROM task_usage GROUP BY job_id, task_index
    ) WHERE avg_cpu_usage IS NOT NULL AND avg_memory_usage IS NOT NULL
),
cls AS (SELECT job_id, task_index, min(scheduling_class) AS scheduling_class FROM task_events GROUP BY job_id, task_index),
p AS (
    SELECT c.scheduling_class, r.cpu_request, r.memory_request, u.avg_cpu_usage, u.avg_memory_usage
    FROM req r JOIN use u USING (job_id, task_index) JOIN cls c USING (job_id, task_index)
    WHERE r.cpu_request > 0 AND r.memory_request > 0
)
SELECT scheduling_class, CAST(count(*) AS BIGINT) AS num_tasks, avg(avg_cpu_usage / cpu_request) AS mean_cpu_ratio,
       avg(avg_memory_usage / memory_request) AS mean_memory_ratio,
       CAST(count(*) FILTER (WHERE avg_cpu_usage > cpu_request) AS BIGINT) AS over_cpu_tasks
FROM p GROUP BY scheduling_class
