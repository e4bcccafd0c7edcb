-- Summed CPU and memory per machine and 5-minute window of start time, over distinct usage rows.
WITH rows AS (SELECT DISTINCT * FROM task_usage)
SELECT machine_id, CAST(600000000 + floor((start_time - 600000000) / 300000000) * 300000000 AS BIGINT) AS window_start,
       sum(CAST(cpu_usage AS DOUBLE)) AS cpu_load, sum(CAST(canonical_memory_usage AS DOUBLE)) AS memory_load,
       CAST(count(DISTINCT (job_id, task_index)) AS BIGINT) AS num_tasks
FROM rows GROUP BY 1, 2
