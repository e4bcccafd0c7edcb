-- Per job: submit, first schedule, last terminal event, queueing delay and duration.
WITH ends AS (
    SELECT job_id, time AS end_time, event_type AS final_status FROM (
        SELECT job_id, time, event_type,
               row_number() OVER (PARTITION BY job_id ORDER BY time DESC, event_type ASC) AS rn
        FROM job_events WHERE event_type BETWEEN 2 AND 6
    ) WHERE rn = 1
),
base AS (
    SELECT job_id, min("user") AS "user",
           min(time) FILTER (WHERE event_type = 0) AS submit_time,
           min(time) FILTER (WHERE event_type = 1) AS schedule_time
    FROM job_events GROUP BY job_id
)
SELECT b.job_id, b."user", b.submit_time, b.schedule_time, e.end_time, e.final_status,
       CASE WHEN b.submit_time IS NULL OR b.submit_time = 0 THEN NULL ELSE b.schedule_time - b.submit_time END AS queue_delay,
       CASE WHEN b.submit_time IS NULL OR b.submit_time = 0 THEN NULL ELSE e.end_time - b.submit_time END AS duration
FROM base b LEFT JOIN ends e USING (job_id)
