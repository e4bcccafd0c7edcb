-- Kaplan-Meier estimate of the time to eviction, per scheduling class.
WITH placed AS (
    SELECT job_id, task_index, outcome,
           coalesce(end_time, greatest(2506200000000, start_time)) - start_time AS duration
    FROM ({placement_history}) WHERE start_time > 0
),
class AS (
    SELECT job_id, task_index, min(scheduling_class) AS scheduling_class FROM task_events GROUP BY ALL
),
counts AS (
    SELECT scheduling_class, duration, count(*) AS n, count(*) FILTER (WHERE outcome = 2) AS evicted
    FROM placed LEFT JOIN class USING (job_id, task_index) GROUP BY ALL
),
risk AS (
    SELECT scheduling_class, duration, evicted,
           CAST(sum(n) OVER (PARTITION BY scheduling_class ORDER BY duration DESC) AS BIGINT) AS at_risk
    FROM counts
)
SELECT scheduling_class, duration, at_risk, evicted,
       product(1 - evicted / at_risk) OVER (PARTITION BY scheduling_class ORDER BY duration) AS survival
FROM risk WHERE evicted > 0
