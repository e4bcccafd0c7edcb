-- Jobs submitted within the trace as rows of the Standard Workload Format.
WITH jobs AS (
    SELECT row_number() OVER (ORDER BY submit_time, job_id) AS job_number, * FROM ({job_lifecycles}) WHERE submit_time > 0
),
more AS (
    SELECT job_id, min(logical_job_name) AS name, min(scheduling_class) AS queue FROM job_events GROUP BY job_id
),
tasks AS (
    SELECT job_id, count(DISTINCT task_index) AS num_tasks FROM task_events
    WHERE event_type = 1 AND machine_id IS NOT NULL GROUP BY job_id
),
named AS (
    SELECT * FROM jobs JOIN more USING (job_id) LEFT JOIN tasks USING (job_id)
    LEFT JOIN (SELECT job_id, cpu_seconds FROM ({job_usage_totals})) USING (job_id)
),
users AS (
    SELECT "user", row_number() OVER (ORDER BY min(job_number)) AS user_number FROM named WHERE "user" IS NOT NULL GROUP BY "user"
),
names AS (
    SELECT name, row_number() OVER (ORDER BY min(job_number)) AS name_number FROM named WHERE name IS NOT NULL GROUP BY name
),
raw AS (
    SELECT job_number, job_id, (submit_time - 600000000) // 1000000 AS submit_seconds, queue_delay // 1000000 AS wait_seconds,
           (end_time - schedule_time) // 1000000 AS run_seconds, coalesce(num_tasks, 0) AS num_tasks, cpu_seconds / num_tasks AS cpu_seconds,
           CASE final_status WHEN 4 THEN 1 WHEN 3 THEN 0 WHEN 5 THEN 5 END AS status, user_number, name_number, queue
    FROM named LEFT JOIN users USING ("user") LEFT JOIN names USING (name)
)
SELECT job_number, job_id,
       CASE WHEN submit_seconds >= 0 THEN submit_seconds ELSE -1 END AS submit_seconds,
       CASE WHEN wait_seconds >= 0 THEN wait_seconds ELSE -1 END AS wait_seconds,
       CASE WHEN run_seconds >= 0 THEN run_seconds ELSE -1 END AS run_seconds,
       num_tasks, CASE WHEN cpu_seconds >= 0 THEN cpu_seconds ELSE -1 END AS cpu_seconds,
       coalesce(status, -1) AS status, coalesce(user_number, -1) AS user_number, coalesce(name_number, -1) AS name_number, coalesce(queue, -1) AS queue
FROM raw
