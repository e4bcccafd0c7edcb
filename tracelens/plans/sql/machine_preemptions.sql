-- Each EVICT directly followed on its machine, within 10 s, by a SCHEDULE of a higher-priority task.
WITH seq AS (
    SELECT machine_id, time, event_type, job_id, task_index, priority,
           lead(time) OVER w AS next_time, lead(event_type) OVER w AS next_type,
           lead(job_id) OVER w AS next_job_id, lead(task_index) OVER w AS next_task_index,
           lead(priority) OVER w AS next_priority
    FROM task_events WHERE event_type IN (1, 2) AND machine_id IS NOT NULL
    WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type DESC, job_id, task_index, priority)
)
SELECT machine_id, time, job_id, task_index, priority, next_job_id, next_task_index, next_priority, next_time - time AS delay
FROM seq WHERE event_type = 2 AND next_type = 1 AND next_priority > priority AND next_time - time <= 10000000
