-- Peak CPU requested by placements open at one instant, per machine, against capacity.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
rows AS (SELECT DISTINCT * FROM task_events),
seq AS (
    SELECT job_id, task_index, machine_id, event_type, time, cpu_request,
           lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time, event_type DESC, machine_id NULLS FIRST, cpu_request NULLS FIRST) AS next_time
    FROM rows WHERE event_type BETWEEN 1 AND 6
),
placements AS (
    SELECT machine_id, time AS s, coalesce(next_time, 2506200000000) AS e,
           coalesce(CAST(cpu_request AS DOUBLE), 0.0) AS r
    FROM seq WHERE event_type = 1 AND machine_id IS NOT NULL
),
instants AS (SELECT DISTINCT machine_id, s AS t FROM placements),
levels AS (
    SELECT i.machine_id, i.t, sum(p.r) AS lvl
    FROM instants i JOIN placements p ON p.machine_id = i.machine_id AND p.s <= i.t AND i.t < p.e
    GROUP BY i.machine_id, i.t
),
peaks AS (
    SELECT m.machine_id, coalesce(max(l.lvl), 0.0) AS peak
    FROM (SELECT DISTINCT machine_id FROM placements) m LEFT JOIN levels l USING (machine_id)
    GROUP BY m.machine_id
)
SELECT p.machine_id, p.peak AS peak_cpu_requested, c.cpu_capacity, p.peak > c.cpu_capacity AS is_overcommitted
FROM peaks p JOIN cap c USING (machine_id)
