-- Per job over distinct usage rows: CPU- and memory-seconds, tasks, machines and windows.
WITH rows AS (SELECT DISTINCT * FROM task_usage)
SELECT job_id,
       coalesce(sum(CAST(cpu_usage AS DOUBLE) * (end_time - start_time) / 1000000.0), 0.0) AS cpu_seconds,
       coalesce(sum(CAST(canonical_memory_usage AS DOUBLE) * (end_time - start_time) / 1000000.0), 0.0) AS memory_seconds,
       CAST(count(DISTINCT task_index) AS BIGINT) AS num_tasks, CAST(count(DISTINCT machine_id) AS BIGINT) AS num_machines,
       CAST(count(*) AS BIGINT) AS num_windows
FROM rows GROUP BY job_id
