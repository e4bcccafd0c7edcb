-- Capacity-time lost to outages over capacity-time available for the whole span.
WITH cap AS (
    SELECT machine_id, cpu_capacity FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
down AS (
    SELECT machine_id, next_time - time AS downtime FROM (
        SELECT machine_id, time, event_type, lead(event_type) OVER w AS next_type, lead(time) OVER w AS next_time
        FROM machine_events WHERE event_type IN (0, 1) AND machine_id IS NOT NULL
        WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type DESC)
    ) WHERE event_type = 1 AND next_type = 0
),
span AS (SELECT max(time) - min(time) AS s FROM machine_events WHERE event_type IN (0, 1)),
avail AS (SELECT sum(cpu_capacity * (SELECT s FROM span)) AS a FROM cap),
lost AS (SELECT coalesce(sum(d.downtime * c.cpu_capacity), 0.0) AS l FROM down d JOIN cap c USING (machine_id))
SELECT a AS total_available_power, l AS total_lost_power,
       CASE WHEN a = 0 OR a IS NULL THEN NULL ELSE l / a * 100 END AS percentage_lost
FROM avail, lost
