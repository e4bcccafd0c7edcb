-- Latest event per task, machine of its latest SCHEDULE, and distinct (time, machine) SCHEDULE keys.
WITH o AS (
    SELECT job_id, task_index, time, event_type,
           row_number() OVER (PARTITION BY job_id, task_index ORDER BY time DESC, event_type ASC, machine_id DESC NULLS LAST) AS rn
    FROM task_events
),
s AS (
    SELECT job_id, task_index, machine_id FROM (
        SELECT job_id, task_index, machine_id,
               row_number() OVER (PARTITION BY job_id, task_index ORDER BY time DESC, machine_id DESC NULLS LAST) AS rn
        FROM task_events WHERE event_type = 1
    ) WHERE rn = 1
),
n AS (
    SELECT job_id, task_index, count(*) AS k FROM (SELECT DISTINCT job_id, task_index, time, machine_id FROM task_events WHERE event_type = 1)
    GROUP BY job_id, task_index
)
SELECT o.job_id, o.task_index, o.time AS last_time, o.event_type AS last_event_type, s.machine_id AS last_machine_id,
       CAST(coalesce(n.k, 0) AS BIGINT) AS num_schedules
FROM o LEFT JOIN s USING (job_id, task_index) LEFT JOIN n USING (job_id, task_index)
WHERE o.rn = 1
