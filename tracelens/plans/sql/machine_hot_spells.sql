-- Runs of at least 3 consecutive 5-minute windows with mean CPU of all tasks above 80% of capacity.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
load AS (
    SELECT machine_id, CAST(floor((start_time - 600000000) / 300000000) AS BIGINT) AS w,
           sum(CAST(cpu_usage AS DOUBLE) * ((end_time - start_time) / 300000000.0)) AS cpu_load
    FROM (SELECT DISTINCT * FROM task_usage) GROUP BY 1, 2
),
hot AS (
    SELECT l.machine_id, l.w, l.cpu_load,
           l.w - row_number() OVER (PARTITION BY l.machine_id ORDER BY l.w) AS island
    FROM load l JOIN cap c USING (machine_id)
    WHERE l.cpu_load > 0.8 * c.cpu_capacity
)
SELECT machine_id, CAST(600000000 + min(w) * 300000000 AS BIGINT) AS spell_start,
       CAST(600000000 + max(w) * 300000000 + 300000000 AS BIGINT) AS spell_end,
       CAST(count(*) AS BIGINT) AS num_windows, max(cpu_load) AS peak_cpu_load
FROM hot GROUP BY machine_id, island HAVING count(*) >= 3
