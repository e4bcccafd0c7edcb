-- request_vs_usage rows whose task hashes below 5% of 2^32 (MD5 of '42:job:task').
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
)
SELECT r.job_id, r.task_index, r.cpu_request, r.memory_request, u.avg_cpu_usage, u.avg_memory_usage
FROM req r JOIN use u USING (job_id, task_index)
WHERE CAST(('0x' || substr(md5('42:' || CAST(r.job_id AS VARCHAR) || ':' || CAST(r.task_index AS VARCHAR)), 1, 8)) AS UBIGINT)
      < 0.05 * 4294967296
