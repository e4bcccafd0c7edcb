-- Distinct jobs per non-NULL scheduling class.
SELECT scheduling_class, CAST(count(DISTINCT job_id) AS BIGINT) AS num_jobs
FROM job_events WHERE scheduling_class IS NOT NULL GROUP BY scheduling_class
