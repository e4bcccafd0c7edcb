-- Placements whose machine, as of the placement start, did not meet some constraint of the task (brute force).
WITH rows AS (SELECT DISTINCT * FROM task_events),
seq AS (
    SELECT job_id, task_index, machine_id, event_type, time,
           lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time, event_type DESC, machine_id NULLS FIRST) AS next_time
    FROM rows WHERE event_type BETWEEN 1 AND 6
),
placements AS (SELECT DISTINCT job_id, task_index, machine_id, time AS start FROM seq WHERE event_type = 1 AND machine_id IS NOT NULL),
cons AS (SELECT DISTINCT job_id, task_index, attribute_name, comparison_operator AS op, attribute_value AS want FROM task_constraints),
req AS (SELECT p.*, c.attribute_name, c.op, c.want FROM placements p JOIN cons c USING (job_id, task_index)),
looked AS (
    SELECT r.*, a.attribute_deleted AS deleted, a.attribute_value AS have,
           row_number() OVER (PARTITION BY r.job_id, r.task_index, r.machine_id, r.start, r.attribute_name, r.op, r.want
                              ORDER BY a.time DESC NULLS LAST, a.attribute_deleted DESC, a.attribute_value DESC NULLS LAST) AS rn
    FROM req r LEFT JOIN machine_attributes a
      ON a.machine_id = r.machine_id AND a.attribute_name = r.attribute_name AND a.time <= r.start
),
state AS (
    SELECT *, (have IS NOT NULL OR deleted IS NOT NULL) AND NOT coalesce(deleted, false) AS present FROM looked WHERE rn = 1
),
checked AS (
    SELECT job_id, task_index, machine_id, start,
           coalesce(CASE op
               WHEN 0 THEN present AND (want IS NULL OR (CASE WHEN present THEN have END) = want)
               WHEN 1 THEN CASE WHEN want IS NULL THEN NOT present
                                ELSE NOT present OR NOT coalesce((CASE WHEN present THEN have END) = want, false) END
               WHEN 2 THEN present AND TRY_CAST(CASE WHEN present THEN have END AS BIGINT) < TRY_CAST(want AS BIGINT)
               WHEN 3 THEN present AND TRY_CAST(CASE WHEN present THEN have END AS BIGINT) > TRY_CAST(want AS BIGINT)
           END, false) AS ok
    FROM state
)
SELECT job_id, task_index, machine_id, start, CAST(count(*) AS BIGINT) AS num_constraints,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS num_violated
FROM checked GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE NOT ok) > 0
