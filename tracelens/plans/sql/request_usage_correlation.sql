-- Pearson correlation of request with mean usage, one point per task.
WITH req AS (
    SELECT job_id, task_index, cpu_request, memory_request FROM (
        SELECT job_id, task_index, CAST(cpu_request AS DOUBLE) AS cpu_request, CAST(memory_request AS DOUBLE) AS memory_request,
               row_number() OVER (PARTITION BY job_id, task_index ORDER BY time, cpu_request, memory_request) AS rn
        FROM task_events WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL
    ) WHERE rn = 1
),
use AS (
    SELECT * FROM (
        SELECT job_id, task_index, avg(CAST(cpu_usage AS DOUBLE)) AS u_cpu,
               avg(CAST(canonical_memory_usage AS DOUBLE)) AS u_mem
        FROM task_usage GROUP BY job_id, task_index
    ) WHERE u_cpu IS NOT NULL AND u_mem IS NOT NULL
),
p AS (SELECT * FROM req JOIN use USING (job_id, task_index))
SELECT CASE WHEN stddev_pop(cpu_request) * stddev_pop(u_cpu) > 0 THEN covar_pop(cpu_request, u_cpu) / (stddev_pop(cpu_request) * stddev_pop(u_cpu)) END AS cpu_corr,
       CASE WHEN stddev_pop(memory_request) * stddev_pop(u_mem) > 0 THEN covar_pop(memory_request, u_mem) / (stddev_pop(memory_request) * stddev_pop(u_mem)) END AS memory_corr
FROM p
