-- Per machine: mean CPU, peak CPU and mean memory over usage rows.
SELECT machine_id, avg(CAST(cpu_usage AS DOUBLE)) AS avg_cpu_usage, max(CAST(maximum_cpu_usage AS DOUBLE)) AS max_cpu_usage,
       avg(CAST(canonical_memory_usage AS DOUBLE)) AS avg_memory_usage
FROM task_usage GROUP BY machine_id
