-- Statistics of the per-job spread ratio.
WITH j AS (
    SELECT CAST(count(DISTINCT machine_id) AS DOUBLE) / count(*) AS r
    FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL GROUP BY job_id
)
SELECT CAST(count(r) AS BIGINT) AS count, avg(r) AS mean, stddev_samp(r) AS stddev, min(r) AS min, max(r) AS max FROM j
