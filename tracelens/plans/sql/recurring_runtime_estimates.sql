-- Mean duration of the finished earlier runs of each job's name.
WITH jobs AS (
    SELECT job_id, min(logical_job_name) AS logical_job_name,
           min(time) FILTER (WHERE event_type = 0) AS submit_time,
           max(time) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_time
    FROM job_events GROUP BY job_id
),
ended AS (
    SELECT j.*, (SELECT min(event_type) FROM job_events e
                 WHERE e.job_id = j.job_id AND e.time = j.end_time AND event_type BETWEEN 2 AND 6) AS final_status,
           CASE WHEN submit_time <> 0 THEN end_time - submit_time END AS duration
    FROM jobs j WHERE logical_job_name IS NOT NULL
)
SELECT j.job_id, j.logical_job_name, j.submit_time, count(r.job_id) AS num_earlier_runs,
       avg(r.duration) AS estimated_duration, j.duration
FROM ended j LEFT JOIN ended r
  ON r.logical_job_name = j.logical_job_name AND r.job_id <> j.job_id AND r.final_status = 4
 AND r.duration IS NOT NULL AND r.end_time <= j.submit_time
WHERE j.submit_time > 0
GROUP BY j.job_id, j.logical_job_name, j.submit_time, j.duration
