-- Per task (distinct rows): event counts, machines, final outcome and clipped running time.
WITH rows AS (SELECT DISTINCT * FROM task_events),
seq AS (
    SELECT job_id, task_index, time, event_type, machine_id,
           lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time, event_type DESC, machine_id NULLS FIRST) AS next_time
    FROM rows WHERE event_type BETWEEN 1 AND 6
),
run AS (
    SELECT job_id, task_index,
           sum(greatest(least(coalesce(next_time, 2506200000000), 2506200000000) - greatest(time, 600000000), 0)) AS running_time
    FROM seq WHERE event_type = 1 AND machine_id IS NOT NULL GROUP BY job_id, task_index
),
fin AS (
    SELECT job_id, task_index, event_type AS final_status FROM (
        SELECT job_id, task_index, event_type,
               row_number() OVER (PARTITION BY job_id, task_index ORDER BY time DESC, event_type ASC, machine_id DESC NULLS LAST) AS rn
        FROM rows WHERE event_type BETWEEN 2 AND 6
    ) WHERE rn = 1
),
counts AS (
    SELECT job_id, task_index,
           count(*) FILTER (WHERE event_type = 0) AS num_submits,
           count(*) FILTER (WHERE event_type = 1) AS num_schedules,
           count(*) FILTER (WHERE event_type = 2) AS num_evictions,
           count(*) FILTER (WHERE event_type = 3) AS num_failures,
           count(DISTINCT machine_id) FILTER (WHERE event_type = 1) AS num_machines
    FROM rows GROUP BY job_id, task_index
)
SELECT c.job_id, c.task_index, CAST(c.num_submits AS BIGINT) AS num_submits, CAST(c.num_schedules AS BIGINT) AS num_schedules,
       CAST(c.num_evictions AS BIGINT) AS num_evictions, CAST(c.num_failures AS BIGINT) AS num_failures,
       CAST(c.num_machines AS BIGINT) AS num_machines, f.final_status,
       CAST(coalesce(r.running_time, 0) AS BIGINT) AS running_time
FROM counts c LEFT JOIN fin f USING (job_id, task_index) LEFT JOIN run r USING (job_id, task_index)
