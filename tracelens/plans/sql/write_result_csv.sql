-- Distinct jobs per class, saved once with overwrite and once with append: every row twice.
WITH r AS (
    SELECT scheduling_class, CAST(count(DISTINCT job_id) AS BIGINT) AS num_jobs
    FROM job_events WHERE scheduling_class IS NOT NULL GROUP BY scheduling_class
)
SELECT * FROM r UNION ALL SELECT * FROM r
