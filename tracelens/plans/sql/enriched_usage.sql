-- Distinct usage rows with the task's and machine's values in force at their start, and the job's name.
WITH usage AS (
    SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM task_usage)
),
of_task AS (
    SELECT u.id,
           max((e.time, e.priority)) FILTER (WHERE e.priority IS NOT NULL) AS p,
           max((e.time, e.scheduling_class)) FILTER (WHERE e.scheduling_class IS NOT NULL) AS s,
           max((e.time, e.cpu_request)) FILTER (WHERE e.cpu_request IS NOT NULL) AS c,
           max((e.time, e.memory_request)) FILTER (WHERE e.memory_request IS NOT NULL) AS m
    FROM usage u JOIN task_events e ON e.job_id = u.job_id AND e.task_index = u.task_index AND e.time <= u.start_time
    GROUP BY u.id
),
of_machine AS (
    SELECT u.id,
           max((e.time, e.cpu_capacity)) FILTER (WHERE e.cpu_capacity IS NOT NULL) AS c,
           max((e.time, e.memory_capacity)) FILTER (WHERE e.memory_capacity IS NOT NULL) AS m
    FROM usage u JOIN machine_events e ON e.machine_id = u.machine_id AND e.time <= u.start_time AND e.event_type IN (0, 2)
    GROUP BY u.id
),
names AS (
    SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events GROUP BY job_id
)
SELECT u.* EXCLUDE (id), t.p[2] AS priority, t.s[2] AS scheduling_class,
       CAST(t.c[2] AS DOUBLE) AS cpu_request, CAST(t.m[2] AS DOUBLE) AS memory_request,
       CAST(m.c[2] AS DOUBLE) AS cpu_capacity, CAST(m.m[2] AS DOUBLE) AS memory_capacity, logical_job_name
FROM usage u LEFT JOIN of_task t USING (id) LEFT JOIN of_machine m USING (id) LEFT JOIN names USING (job_id)
