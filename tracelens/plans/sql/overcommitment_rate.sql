-- Share of machines whose cumulative scheduled requests exceed capacity.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
req AS (
    SELECT machine_id, sum(CAST(cpu_request AS DOUBLE)) AS total
    FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL AND cpu_request IS NOT NULL
    GROUP BY machine_id
),
flags AS (SELECT r.total > c.cpu_capacity AS over FROM req r JOIN cap c USING (machine_id))
SELECT CAST(count(*) AS BIGINT) AS total_machines,
       CAST(count(*) FILTER (WHERE over) AS BIGINT) AS overcommitted_machines,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE over) AS DOUBLE) / count(*) * 100 END AS percentage
FROM flags
