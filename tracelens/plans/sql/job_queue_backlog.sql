-- Tasks waiting for placement at each span hour start, per class of the SUBMIT (brute force over hours).
WITH rows AS (SELECT DISTINCT * FROM task_events),
seq AS (
    SELECT scheduling_class, event_type, time,
           lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time, event_type DESC, machine_id NULLS FIRST, scheduling_class NULLS FIRST) AS next_time
    FROM rows WHERE event_type BETWEEN 0 AND 6
),
waits AS (
    SELECT scheduling_class, greatest(time, 600000000) AS s,
           least(greatest(coalesce(next_time, 2506200000000), 600000000), 2506200000000) AS e
    FROM seq WHERE event_type = 0
),
hours AS (SELECT CAST(h AS INTEGER) AS hour, 600000000 + h * 3600000000 AS hour_start FROM range(696) t(h)),
classes AS (SELECT DISTINCT scheduling_class FROM waits WHERE e > s)
SELECT h.hour, CAST(h.hour_start AS BIGINT) AS hour_start, c.scheduling_class,
       CAST((SELECT count(*) FROM waits w WHERE w.scheduling_class IS NOT DISTINCT FROM c.scheduling_class
                AND w.e > w.s AND w.s <= h.hour_start AND h.hour_start < w.e) AS BIGINT) AS pending_tasks
FROM hours h, classes c
