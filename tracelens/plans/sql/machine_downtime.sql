-- Each REMOVE whose next ADD/REMOVE row (time, then code descending) is an ADD.
SELECT machine_id, time AS down_time, next_time AS up_time, next_time - time AS downtime
FROM (
    SELECT machine_id, time, event_type,
           lead(event_type) OVER w AS next_type,
           lead(time) OVER w AS next_time
    FROM machine_events
    WHERE event_type IN (0, 1) AND machine_id IS NOT NULL
    WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type DESC)
) WHERE event_type = 1 AND next_type = 0
