-- CPU time per scheduling class and outcome of the placement it was spent in.
WITH placed AS (
    {placement_history}
),
class AS (
    SELECT job_id, task_index, min(scheduling_class) AS scheduling_class FROM task_events GROUP BY ALL
),
usage AS (
    SELECT DISTINCT * FROM task_usage WHERE end_time > start_time
),
parts AS (
    SELECT job_id, task_index, outcome, 1 AS n, cpu_seconds FROM placed
    UNION ALL
    SELECT job_id, task_index, -1, 0, coalesce(CAST(cpu_usage AS DOUBLE), 0.0) * (end_time - start_time) / 1000000.0
    FROM usage u
    WHERE NOT EXISTS (
        SELECT 1 FROM placed p
        WHERE u.job_id = p.job_id AND u.task_index = p.task_index AND u.machine_id = p.machine_id
          AND u.start_time >= p.start_time AND (p.end_time IS NULL OR u.start_time < p.end_time))
),
sums AS (
    SELECT scheduling_class, outcome, CAST(sum(n) AS BIGINT) AS num_placements, sum(cpu_seconds) AS cpu_seconds
    FROM parts LEFT JOIN class USING (job_id, task_index) GROUP BY ALL
)
SELECT *, cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY scheduling_class), 0) AS share FROM sums
