-- REMOVE rows per machine with a capacity, 0 when none.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.machine_id, c.cpu_capacity AS cpu,
       CAST((SELECT count(*) FROM machine_events r WHERE r.event_type = 1 AND r.machine_id = c.machine_id) AS BIGINT) AS num_removals
FROM cap c
