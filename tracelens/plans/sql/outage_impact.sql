-- Per outage, the placements it hit and when their tasks ran again.
WITH placed AS (
    {placement_history}
),
runs AS (
    SELECT *, lead(start_time) OVER w AS next_start, lead(machine_id) OVER w AS next_machine
    FROM placed WINDOW w AS (PARTITION BY job_id, task_index ORDER BY start_time)
),
rows AS (
    SELECT DISTINCT machine_id, time, event_type FROM machine_events
    WHERE event_type IN (0, 1) AND machine_id IS NOT NULL
),
outages AS (
    SELECT machine_id, time AS down_time, next_time AS up_time FROM (
        SELECT *, lead(time) OVER w AS next_time, lead(event_type) OVER w AS next_type
        FROM rows WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type DESC)
    ) WHERE event_type = 1 AND (next_type IS NULL OR next_type = 0)
)
SELECT o.machine_id, down_time, up_time, count(r.job_id) AS num_tasks,
       coalesce(sum(cpu_request), 0.0) AS cpu_requested,
       count(next_start) AS restarted_tasks,
       count(*) FILTER (WHERE next_machine <> r.machine_id) AS moved_tasks,
       avg(next_start - down_time) / 1000000.0 AS mean_restart_seconds
FROM outages o LEFT JOIN runs r
  ON r.machine_id = o.machine_id AND r.start_time < down_time AND (r.end_time IS NULL OR down_time <= r.end_time)
GROUP BY o.machine_id, down_time, up_time
