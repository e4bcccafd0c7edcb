-- Ten machines with the most evictions, with capacity.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
ev AS (
    SELECT machine_id, count(*) AS num_evictions FROM task_events
    WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY machine_id
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY num_evictions DESC, machine_id) AS INTEGER) AS rank,
           machine_id, CAST(num_evictions AS BIGINT) AS num_evictions
    FROM ev
)
SELECT r.rank, r.machine_id, r.num_evictions, c.cpu_capacity
FROM ranked r LEFT JOIN cap c USING (machine_id)
WHERE r.rank <= 10
