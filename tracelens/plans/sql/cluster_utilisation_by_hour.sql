-- Per hour of the span, time averages of capacity up, requested and used CPU.
WITH hours AS (
    SELECT CAST(range AS INTEGER) AS hour, 600000000 + range * 3600000000 AS s FROM range(696)
),
adds AS (
    SELECT DISTINCT machine_id, time, event_type FROM machine_events
    WHERE event_type IN (0, 1) AND machine_id IS NOT NULL
),
spans AS (
    SELECT machine_id, event_type, time AS s, lead(time) OVER (PARTITION BY machine_id ORDER BY time, event_type DESC) AS e
    FROM adds
),
capacity AS (
    SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS v,
           row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
    FROM machine_events WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
),
placed AS (
    {placement_history}
),
intervals AS (
    SELECT 'up' AS kind, s, e, v FROM spans JOIN capacity USING (machine_id) WHERE event_type = 0 AND rn = 1
    UNION ALL
    SELECT 'requested', start_time, end_time, cpu_request FROM placed
    UNION ALL
    SELECT 'used', start_time, end_time, CAST(cpu_usage AS DOUBLE)
    FROM (SELECT DISTINCT * FROM task_usage) WHERE end_time > start_time
),
cuts AS (
    SELECT hour, h.s AS hour_start, kind,
           v * greatest(least(coalesce(i.e, 2506200000000), h.s + 3600000000) - greatest(i.s, h.s), 0) / 3600000000.0 AS part
    FROM hours h LEFT JOIN intervals i ON i.s < h.s + 3600000000 AND (i.e IS NULL OR i.e > h.s)
)
SELECT hour, hour_start,
       coalesce(sum(part) FILTER (WHERE kind = 'up'), 0.0) AS cpu_up,
       coalesce(sum(part) FILTER (WHERE kind = 'requested'), 0.0) AS cpu_requested,
       coalesce(sum(part) FILTER (WHERE kind = 'used'), 0.0) AS cpu_used
FROM cuts GROUP BY hour, hour_start
