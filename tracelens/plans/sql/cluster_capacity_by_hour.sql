-- Machines up (last ADD/REMOVE at or before the hour start is an ADD) and their capacity, per hour.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
rows AS (
    SELECT DISTINCT machine_id, greatest(time, 600000000) AS t, time, event_type FROM machine_events
    WHERE event_type IN (0, 1) AND machine_id IS NOT NULL
),
hours AS (SELECT CAST(h AS INTEGER) AS hour, 600000000 + h * 3600000000 AS hour_start FROM range(696) t(h)),
last_row AS (
    SELECT h.hour, h.hour_start, r.machine_id,
           arg_max(r.event_type, (r.time, -r.event_type)) AS state
    FROM hours h JOIN rows r ON r.t <= h.hour_start
    GROUP BY h.hour, h.hour_start, r.machine_id
)
SELECT h.hour, CAST(h.hour_start AS BIGINT) AS hour_start,
       CAST(count(l.machine_id) FILTER (WHERE l.state = 0) AS BIGINT) AS machines_up,
       coalesce(sum(c.cpu_capacity) FILTER (WHERE l.state = 0), 0.0) AS cpu_up
FROM hours h LEFT JOIN last_row l ON l.hour = h.hour
LEFT JOIN cap c ON c.machine_id = l.machine_id
GROUP BY h.hour, h.hour_start
