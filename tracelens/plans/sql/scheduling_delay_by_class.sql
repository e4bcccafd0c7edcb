-- Waits from a SUBMIT (time > 0) to a directly following SCHEDULE, per class of the SUBMIT.
WITH rows AS (SELECT DISTINCT * FROM task_events),
seq AS (
    SELECT scheduling_class, time, event_type,
           lead(event_type) OVER w AS next_type, lead(time) OVER w AS next_time
    FROM rows WHERE event_type IN (0, 1)
    WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time, event_type, machine_id NULLS FIRST, scheduling_class NULLS FIRST)
),
waits AS (SELECT scheduling_class, next_time - time AS wait FROM seq WHERE event_type = 0 AND time > 0 AND next_type = 1)
SELECT scheduling_class, CAST(count(*) AS BIGINT) AS num_waits, avg(CAST(wait AS DOUBLE)) / 1000000.0 AS mean_wait_seconds,
       max(wait) AS max_wait, CAST(count(*) FILTER (WHERE wait = 0) AS BIGINT) AS zero_waits
FROM waits GROUP BY scheduling_class
