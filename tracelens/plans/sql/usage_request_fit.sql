-- Least-squares line of mean usage on request per measure, over request_vs_usage tasks.
WITH req AS (
    SELECT job_id, task_index, cpu_request, memory_request FROM (
        SELECT job_id, task_index, CAST(cpu_request AS DOUBLE) AS cpu_request, CAST(memory_request AS DOUBLE) AS memory_request,
               row_number() OVER (PARTITION BY job_id, task_index ORDER BY time, cpu_request, memory_request) AS rn
        FROM task_events WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL
    ) WHERE rn = 1
),
use AS (
    SELECT * FROM (
        SELECT job_id, task_index, avg(CAST(cpu_usage AS DOUBLE)) AS u_cpu, avg(CAST(canonical_memory_usage AS DOUBLE)) AS u_mem
        FROM task_usage GROUP BY job_id, task_index
    ) WHERE u_cpu IS NOT NULL AND u_mem IS NOT NULL
),
p AS (SELECT * FROM req JOIN use USING (job_id, task_index)),
pts AS (
    SELECT 'cpu' AS measure, cpu_request AS x, u_cpu AS y FROM p
    UNION ALL SELECT 'memory', memory_request, u_mem FROM p
),
m AS (SELECT 'cpu' AS measure UNION ALL SELECT 'memory')
SELECT m.measure,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN pow(covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)), 2) END AS r2,
       CAST(count(x) AS BIGINT) AS num_points
FROM m LEFT JOIN pts USING (measure) GROUP BY m.measure
