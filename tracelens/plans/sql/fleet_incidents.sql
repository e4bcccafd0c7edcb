-- Outages that begin within a minute of the one before, joined into incidents.
WITH outages AS (
    {outage_impact}
),
marked AS (
    SELECT *, coalesce(down_time - lag(down_time) OVER (ORDER BY down_time) > 60000000, true) AS begins FROM outages
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (ORDER BY down_time RANGE UNBOUNDED PRECEDING) AS incident FROM marked
),
capacity AS (
    SELECT machine_id, arg_min(CAST(cpu_capacity AS DOUBLE), (time, cpu_capacity)) AS cpu_capacity
    FROM machine_events WHERE event_type = 0 AND cpu_capacity IS NOT NULL GROUP BY machine_id
),
capacities AS (
    SELECT incident, sum(cpu_capacity) AS cpu_down
    FROM (SELECT DISTINCT incident, machine_id FROM numbered) JOIN capacity USING (machine_id) GROUP BY incident
)
SELECT min(down_time) AS first_down_time, max(down_time) AS last_down_time,
       CASE WHEN count(up_time) = count(*) THEN max(up_time) END AS back_time,
       count(*) AS num_outages, count(DISTINCT machine_id) AS num_machines,
       coalesce(max(cpu_down), 0.0) AS cpu_down, CAST(sum(num_tasks) AS BIGINT) AS num_tasks
FROM numbered LEFT JOIN capacities USING (incident) GROUP BY incident
