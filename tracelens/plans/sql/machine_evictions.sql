-- EVICT rows per machine.
SELECT machine_id, CAST(count(*) AS BIGINT) AS num_evictions
FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL
GROUP BY machine_id
