-- Statistics of capacity over machines.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(count(cpu_capacity) AS BIGINT) AS count, avg(cpu_capacity) AS mean,
       stddev_samp(cpu_capacity) AS stddev, min(cpu_capacity) AS min, max(cpu_capacity) AS max
FROM cap
