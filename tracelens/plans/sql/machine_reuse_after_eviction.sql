-- Share of post-eviction placements on the same machine.
WITH r AS (
    SELECT machine_id = next_machine AS same_machine FROM (
        SELECT machine_id, event_type, lead(event_type) OVER w AS next_type, lead(machine_id) OVER w AS next_machine
        FROM task_events WHERE event_type IN (1, 2) AND machine_id IS NOT NULL
        WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time, event_type DESC, machine_id)
    ) WHERE event_type = 2 AND next_type = 1
)
SELECT same_machine, CAST(count(*) AS BIGINT) AS count,
       count(*) * 100.0 / (SELECT count(*) FROM r) AS percentage
FROM r GROUP BY same_machine
