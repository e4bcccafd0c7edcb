-- Finished placements that ran over 1.5 times their job's median.
WITH done AS (
    SELECT job_id, machine_id, end_time, end_time - start_time AS runtime
    FROM ({placement_history}) WHERE outcome = 4 AND start_time > 0
),
judged AS (
    SELECT *, median(runtime) OVER (PARTITION BY job_id) AS mid FROM done
)
SELECT job_id, count(*) AS num_finished, any_value(mid) / 1000000.0 AS median_seconds,
       count(*) FILTER (WHERE runtime > 1.5 * mid) AS num_stragglers,
       count(DISTINCT machine_id) FILTER (WHERE runtime > 1.5 * mid) AS straggler_machines,
       (max(end_time) - max(end_time) FILTER (WHERE runtime <= 1.5 * mid)) / 1000000.0 AS delay_seconds
FROM judged GROUP BY job_id
