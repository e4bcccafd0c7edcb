-- Per job name, the request that covers 99% of its measured time, and the mean request.
WITH names AS (
    SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events GROUP BY job_id HAVING min(logical_job_name) IS NOT NULL
),
requests AS (
    SELECT job_id, task_index, CAST(cpu_request AS DOUBLE) AS cpu_request, CAST(memory_request AS DOUBLE) AS memory_request,
           row_number() OVER (PARTITION BY job_id, task_index ORDER BY time, cpu_request, memory_request) AS rn
    FROM task_events WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL
),
rows AS (
    SELECT logical_job_name, u.end_time - u.start_time AS n, CAST(cpu_usage AS DOUBLE) AS cpu,
           CAST(canonical_memory_usage AS DOUBLE) AS memory, cpu_request, memory_request
    FROM (SELECT DISTINCT * FROM task_usage WHERE end_time > start_time) u
    JOIN names USING (job_id)
    LEFT JOIN (SELECT * FROM requests WHERE rn = 1) r ON r.job_id = u.job_id AND r.task_index = u.task_index
),
cpu AS (
    SELECT logical_job_name, cpu, sum(n) OVER (PARTITION BY logical_job_name ORDER BY cpu) AS upto,
           sum(n) OVER (PARTITION BY logical_job_name) AS whole
    FROM rows WHERE cpu IS NOT NULL
),
memory AS (
    SELECT logical_job_name, memory, sum(n) OVER (PARTITION BY logical_job_name ORDER BY memory) AS upto,
           sum(n) OVER (PARTITION BY logical_job_name) AS whole
    FROM rows WHERE memory IS NOT NULL
)
SELECT logical_job_name, sum(n) / 1000000.0 AS measured_seconds,
       any_value(c.needed) AS needed_cpu,
       sum(cpu_request * n) / sum(n) FILTER (WHERE cpu_request IS NOT NULL) AS requested_cpu,
       any_value(m.needed) AS needed_memory,
       sum(memory_request * n) / sum(n) FILTER (WHERE memory_request IS NOT NULL) AS requested_memory
FROM rows
LEFT JOIN (SELECT logical_job_name, min(cpu) AS needed FROM cpu WHERE 100 * upto >= 99 * whole GROUP BY ALL) c USING (logical_job_name)
LEFT JOIN (SELECT logical_job_name, min(memory) AS needed FROM memory WHERE 100 * upto >= 99 * whole GROUP BY ALL) m USING (logical_job_name)
GROUP BY logical_job_name
