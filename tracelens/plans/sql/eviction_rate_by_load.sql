-- Evictions per machine and 5-minute window, by load in tenths of capacity.
WITH usage AS (
    SELECT machine_id, start_time, end_time, CAST(cpu_usage AS DOUBLE) AS v,
           unnest(range(CAST(floor((start_time - 600000000) / 300000000.0) AS BIGINT),
                        CAST(floor((end_time - 1 - 600000000) / 300000000.0) AS BIGINT) + 1)) AS w
    FROM (SELECT DISTINCT * FROM task_usage) WHERE end_time > start_time AND cpu_usage IS NOT NULL
),
parts AS (
    SELECT machine_id, w, 0 AS evicted,
           v * ((least(end_time, 600000000 + (w + 1) * 300000000) - greatest(start_time, 600000000 + w * 300000000)) / 300000000.0) AS load
    FROM usage
    UNION ALL
    SELECT machine_id, CAST(floor((time - 600000000) / 300000000.0) AS BIGINT), 1, NULL
    FROM (SELECT DISTINCT * FROM task_events) WHERE event_type = 2 AND machine_id IS NOT NULL AND time > 0
),
windows AS (
    SELECT machine_id, w, sum(load) AS load, sum(evicted) AS evicted FROM parts GROUP BY machine_id, w
),
capacity AS (
    SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS capacity,
           row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
    FROM machine_events WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
)
SELECT CAST(CASE WHEN load IS NULL OR capacity IS NULL OR capacity = 0 THEN NULL
                 ELSE least(floor(10 * load / capacity), 10) END AS INTEGER) AS load_level,
       count(*) AS num_windows, CAST(sum(evicted) AS BIGINT) AS num_evictions, sum(evicted) / count(*) AS evictions_per_window
FROM windows LEFT JOIN (SELECT * FROM capacity WHERE rn = 1) USING (machine_id)
GROUP BY 1
