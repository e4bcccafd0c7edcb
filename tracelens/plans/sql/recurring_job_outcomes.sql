-- Per logical job name: distinct jobs, and jobs with a FINISH, FAIL or KILL row.
SELECT logical_job_name, CAST(count(DISTINCT job_id) AS BIGINT) AS num_jobs,
       CAST(count(DISTINCT job_id) FILTER (WHERE event_type = 4) AS BIGINT) AS finished_jobs,
       CAST(count(DISTINCT job_id) FILTER (WHERE event_type = 3) AS BIGINT) AS failed_jobs,
       CAST(count(DISTINCT job_id) FILTER (WHERE event_type = 5) AS BIGINT) AS killed_jobs,
       CAST(count(DISTINCT job_id) FILTER (WHERE event_type = 4) AS DOUBLE) / count(DISTINCT job_id) AS finish_rate
FROM job_events WHERE logical_job_name IS NOT NULL GROUP BY logical_job_name
