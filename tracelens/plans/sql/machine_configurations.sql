-- Machines per (platform, cpu, memory) of their first complete ADD.
WITH firsts AS (
    SELECT machine_id, platform_id, cpu, mem FROM (
        SELECT machine_id, platform_id, CAST(cpu_capacity AS DOUBLE) AS cpu, CAST(memory_capacity AS DOUBLE) AS mem,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity, memory_capacity, platform_id) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND platform_id IS NOT NULL
          AND cpu_capacity IS NOT NULL AND memory_capacity IS NOT NULL
    ) WHERE rn = 1
)
SELECT platform_id, cpu AS cpu_capacity, mem AS memory_capacity, CAST(count(*) AS BIGINT) AS num_machines,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM firsts) AS share
FROM firsts GROUP BY platform_id, cpu, mem
