-- Placements by class, priority and outcome, with every subtotal.
WITH class AS (
    SELECT job_id, task_index, min(scheduling_class) AS scheduling_class FROM task_events GROUP BY ALL
),
placed AS (
    SELECT * FROM ({placement_history}) LEFT JOIN class USING (job_id, task_index)
)
SELECT grouping(scheduling_class) = 0 AS by_class, grouping(priority) = 0 AS by_priority, grouping(outcome) = 0 AS by_outcome,
       scheduling_class, priority, outcome, count(*) AS num_placements,
       count(DISTINCT (job_id, task_index)) AS num_tasks, count(DISTINCT machine_id) AS num_machines, sum(cpu_seconds) AS cpu_seconds
FROM placed GROUP BY CUBE (scheduling_class, priority, outcome)
