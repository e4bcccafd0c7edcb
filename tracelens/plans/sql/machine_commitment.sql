-- Cumulative CPU requested by SCHEDULE rows per machine against its capacity.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
req AS (
    SELECT machine_id, sum(CAST(cpu_request AS DOUBLE)) AS total_cpu_requested
    FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL AND cpu_request IS NOT NULL
    GROUP BY machine_id
)
SELECT r.machine_id, r.total_cpu_requested, c.cpu_capacity, r.total_cpu_requested > c.cpu_capacity AS is_overcommitted
FROM req r JOIN cap c USING (machine_id)
