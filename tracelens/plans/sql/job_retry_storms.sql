-- Job-hours with at least 10 resubmissions (SUBMITs after a task's first), tasks resubmitted and machines used.
WITH rows AS (
    SELECT DISTINCT *, CAST(CASE WHEN time >= 600000000 THEN floor((time - 600000000) / 3600000000) ELSE -1 END AS INTEGER) AS hour
    FROM task_events
),
firsts AS (SELECT job_id, task_index, min(time) AS t0 FROM rows WHERE event_type = 0 GROUP BY 1, 2),
re AS (
    SELECT r.job_id, r.hour, CAST(count(*) AS BIGINT) AS resubmissions, CAST(count(DISTINCT r.task_index) AS BIGINT) AS tasks_resubmitted
    FROM rows r JOIN firsts f ON f.job_id = r.job_id AND f.task_index = r.task_index
    WHERE r.event_type = 0 AND r.time > f.t0
    GROUP BY 1, 2 HAVING count(*) >= 10
),
pl AS (
    SELECT job_id, hour, count(DISTINCT machine_id) AS m FROM rows
    WHERE event_type = 1 AND machine_id IS NOT NULL GROUP BY 1, 2
)
SELECT re.job_id, re.hour, re.resubmissions, re.tasks_resubmitted, CAST(coalesce(pl.m, 0) AS BIGINT) AS machines
FROM re LEFT JOIN pl ON pl.job_id = re.job_id AND pl.hour = re.hour
