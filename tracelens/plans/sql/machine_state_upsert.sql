-- Latest event per machine (time, code descending, capacities and platform NULL first), and latest known capacities.
WITH o AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time DESC, event_type ASC,
               cpu_capacity DESC NULLS LAST, memory_capacity DESC NULLS LAST, platform_id DESC NULLS LAST) AS rn
    FROM machine_events WHERE machine_id IS NOT NULL
),
c AS (
    SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu FROM (
        SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time DESC, event_type ASC,
                   cpu_capacity DESC NULLS LAST, memory_capacity DESC NULLS LAST, platform_id DESC NULLS LAST) AS rn
        FROM machine_events WHERE machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
m AS (
    SELECT machine_id, CAST(memory_capacity AS DOUBLE) AS mem FROM (
        SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time DESC, event_type ASC,
                   cpu_capacity DESC NULLS LAST, memory_capacity DESC NULLS LAST, platform_id DESC NULLS LAST) AS rn
        FROM machine_events WHERE machine_id IS NOT NULL AND memory_capacity IS NOT NULL
    ) WHERE rn = 1
)
SELECT o.machine_id, o.time AS last_time, o.event_type AS last_event_type, o.event_type <> 1 AS is_up,
       c.cpu AS cpu_capacity, m.mem AS memory_capacity
FROM o LEFT JOIN c USING (machine_id) LEFT JOIN m USING (machine_id)
WHERE o.rn = 1
