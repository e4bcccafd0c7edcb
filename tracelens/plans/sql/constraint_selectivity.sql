-- Per distinct constraint: tasks carrying it, fleet machines meeting it at the span end, share of the fleet.
WITH snap AS (
    SELECT machine_id, attribute_name, attribute_value FROM (
        SELECT machine_id, attribute_name, attribute_value, attribute_deleted,
               row_number() OVER (PARTITION BY machine_id, attribute_name
                                  ORDER BY time DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
        FROM machine_attributes WHERE time <= 2506200000000
    ) WHERE rn = 1 AND NOT attribute_deleted
),
fleet AS (SELECT DISTINCT machine_id FROM machine_events WHERE machine_id IS NOT NULL),
cons AS (
    SELECT attribute_name, comparison_operator, attribute_value, count(DISTINCT (job_id, task_index)) AS num_tasks
    FROM task_constraints GROUP BY 1, 2, 3
),
checks AS (
    SELECT c.attribute_name, c.comparison_operator, c.attribute_value, f.machine_id,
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
met AS (
    SELECT attribute_name, comparison_operator, attribute_value, count(*) FILTER (WHERE coalesce(ok, false)) AS n
    FROM checks GROUP BY 1, 2, 3
)
SELECT c.attribute_name, c.comparison_operator, c.attribute_value, CAST(c.num_tasks AS BIGINT) AS num_tasks,
       CAST(coalesce(m.n, 0) AS BIGINT) AS num_machines,
       CASE WHEN (SELECT count(*) FROM fleet) = 0 THEN NULL ELSE coalesce(m.n, 0) / (SELECT CAST(count(*) AS DOUBLE) FROM fleet) END AS selectivity
FROM cons c LEFT JOIN met m
  ON m.attribute_name = c.attribute_name AND m.comparison_operator = c.comparison_operator
 AND m.attribute_value IS NOT DISTINCT FROM c.attribute_value
