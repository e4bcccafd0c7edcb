-- One request per task: the earliest row with both requests, ties to smaller cpu then memory.
SELECT job_id, task_index, cpu_request, memory_request FROM (
    SELECT job_id, task_index, CAST(cpu_request AS DOUBLE) AS cpu_request, CAST(memory_request AS DOUBLE) AS memory_request,
           row_number() OVER (PARTITION BY job_id, task_index ORDER BY time, cpu_request, memory_request) AS rn
    FROM task_events WHERE cpu_request IS NOT NULL AND memory_request IS NOT NULL
) WHERE rn = 1
