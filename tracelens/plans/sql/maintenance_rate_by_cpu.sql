-- Removals per machine for each capacity value.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
rem AS (SELECT machine_id, count(*) AS n FROM machine_events WHERE event_type = 1 GROUP BY machine_id)
SELECT c.cpu_capacity AS cpu, CAST(sum(coalesce(r.n, 0)) AS BIGINT) AS total_removals,
       CAST(count(*) AS BIGINT) AS num_machines,
       CAST(sum(coalesce(r.n, 0)) AS DOUBLE) / count(*) AS maintenance_rate
FROM cap c LEFT JOIN rem r USING (machine_id)
GROUP BY c.cpu_capacity
