-- Outages after which the returning ADD has another capacity than the last ADD with a capacity before the REMOVE.
WITH rows AS (
    SELECT DISTINCT machine_id, time, event_type, CAST(cpu_capacity AS DOUBLE) AS cpu
    FROM machine_events WHERE event_type IN (0, 1) AND machine_id IS NOT NULL
),
seq AS (
    SELECT machine_id, time, event_type, cpu,
           last_value(CASE WHEN event_type = 0 THEN cpu END IGNORE NULLS) OVER (
               PARTITION BY machine_id ORDER BY time, event_type DESC, cpu NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cpu_before,
           lead(time) OVER w AS next_time, lead(event_type) OVER w AS next_type, lead(cpu) OVER w AS next_cpu
    FROM rows WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type DESC, cpu NULLS FIRST)
)
SELECT machine_id, time AS down_time, next_time AS up_time, cpu_before, next_cpu AS cpu_after
FROM seq
WHERE event_type = 1 AND next_type = 0 AND cpu_before IS NOT NULL AND next_cpu IS NOT NULL AND cpu_before <> next_cpu
