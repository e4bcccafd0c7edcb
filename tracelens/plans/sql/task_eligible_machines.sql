-- Per constrained task, fleet machines meeting all its constraints at the span end (brute force).
WITH snap AS (
    SELECT machine_id, attribute_name, attribute_value FROM (
        SELECT machine_id, attribute_name, attribute_value, attribute_deleted,
               row_number() OVER (PARTITION BY machine_id, attribute_name
                                  ORDER BY time DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
        FROM machine_attributes WHERE time <= 2506200000000
    ) WHERE rn = 1 AND NOT attribute_deleted
),
fleet AS (SELECT DISTINCT machine_id FROM machine_events WHERE machine_id IS NOT NULL),
cons AS (SELECT DISTINCT job_id, task_index, attribute_name, comparison_operator, attribute_value FROM task_constraints),
checks AS (
    SELECT c.job_id, c.task_index, f.machine_id,
           CASE c.comparison_operator
               WHEN 0 THEN s.machine_id IS NOT NULL AND (c.attribute_value IS NULL OR s.attribute_value = c.attribute_value)
               WHEN 1 THEN CASE WHEN c.attribute_value IS NULL THEN s.machine_id IS NULL
                                ELSE s.machine_id IS NULL OR s.attribute_value IS DISTINCT FROM c.attribute_value END
               WHEN 2 THEN s.machine_id IS NOT NULL AND TRY_CAST(s.attribute_value AS BIGINT) < TRY_CAST(c.attribute_value AS BIGINT)
               WHEN 3 THEN s.machine_id IS NOT NULL AND TRY_CAST(s.attribute_value AS BIGINT) > TRY_CAST(c.attribute_value AS BIGINT)
               ELSE false END AS ok
    FROM cons c CROSS JOIN fleet f
    LEFT JOIN snap s ON s.machine_id = f.machine_id AND s.attribute_name = c.attribute_name
),
per_machine AS (
    SELECT job_id, task_index, machine_id, bool_and(coalesce(ok, false)) AS all_ok FROM checks GROUP BY 1, 2, 3
),
counts AS (SELECT job_id, task_index, count(*) AS n FROM cons GROUP BY 1, 2)
SELECT c.job_id, c.task_index, CAST(c.n AS BIGINT) AS num_constraints,
       CAST(coalesce((SELECT count(*) FROM per_machine p WHERE p.job_id = c.job_id AND p.task_index = c.task_index AND p.all_ok), 0) AS BIGINT) AS num_eligible_machines
FROM counts c
