-- Distinct jobs with an EVICT, FAIL or code-4 row, over all distinct jobs.
WITH t AS (SELECT count(DISTINCT job_id) AS total FROM job_events),
     k AS (SELECT count(DISTINCT job_id) AS killed FROM job_events WHERE event_type IN (2, 3, 4))
SELECT CAST(total AS BIGINT) AS total_jobs, CAST(killed AS BIGINT) AS killed_jobs,
       CASE WHEN total = 0 THEN NULL ELSE CAST(killed AS DOUBLE) / total * 100 END AS percentage
FROM t, k
