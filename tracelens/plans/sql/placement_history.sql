-- Placements of tasks with their end and the CPU time used in them.
WITH rows AS (
    SELECT DISTINCT * FROM task_events WHERE event_type BETWEEN 1 AND 6
),
seq AS (
    SELECT *, lead(time) OVER w AS next_time, lead(event_type) OVER w AS next_type,
           count(*) FILTER (WHERE time = 0 AND event_type = 1) OVER t
             - count(*) FILTER (WHERE time = 0 AND event_type > 1) OVER t AS open_at_zero
    FROM rows
    WINDOW w AS (PARTITION BY job_id, task_index
                 ORDER BY time, event_type DESC, machine_id NULLS FIRST, priority NULLS FIRST, cpu_request NULLS FIRST),
           t AS (PARTITION BY job_id, task_index)
),
placed AS (
    SELECT job_id, task_index, time AS start_time, next_time AS end_time, machine_id, next_type AS outcome, priority,
           CAST(cpu_request AS DOUBLE) AS cpu_request
    FROM seq
    WHERE event_type = 1 AND machine_id IS NOT NULL AND (next_time IS NULL OR next_time > time)
      AND (time <> 0 OR open_at_zero > 0)
),
usage AS (
    SELECT DISTINCT * FROM task_usage WHERE end_time > start_time
)
SELECT p.*, coalesce(sum(CAST(u.cpu_usage AS DOUBLE) * (u.end_time - u.start_time) / 1000000.0), 0.0) AS cpu_seconds
FROM placed p LEFT JOIN usage u
  ON u.job_id = p.job_id AND u.task_index = p.task_index AND u.machine_id = p.machine_id
 AND u.start_time >= p.start_time AND (p.end_time IS NULL OR u.start_time < p.end_time)
GROUP BY ALL
