-- Fault counts per table and check, counted in rows.
WITH fleet AS (SELECT DISTINCT machine_id FROM machine_events WHERE machine_id IS NOT NULL),
me AS (
    SELECT 'machine_events' AS t, count(*) AS rows,
           count(*) FILTER (WHERE time IS NULL OR machine_id IS NULL OR event_type IS NULL) AS null_mandatory,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_events)) AS repeated_row,
           count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT BETWEEN 0 AND 2) AS unknown_code,
           count(*) FILTER (WHERE time IS NOT NULL AND time <> 0 AND time NOT BETWEEN 600000000 AND 2506200000000) AS out_of_span
    FROM machine_events
),
ma AS (
    SELECT 'machine_attributes' AS t, count(*) AS rows,
           count(*) FILTER (WHERE time IS NULL OR machine_id IS NULL OR attribute_name IS NULL OR attribute_deleted IS NULL) AS null_mandatory,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_attributes)) AS repeated_row,
           count(*) FILTER (WHERE time IS NOT NULL AND time <> 0 AND time NOT BETWEEN 600000000 AND 2506200000000) AS out_of_span
    FROM machine_attributes
),
je AS (
    SELECT 'job_events' AS t, count(*) AS rows,
           count(*) FILTER (WHERE time IS NULL OR job_id IS NULL OR event_type IS NULL) AS null_mandatory,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_events)) AS repeated_row,
           count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT BETWEEN 0 AND 8) AS unknown_code,
           count(*) FILTER (WHERE time IS NOT NULL AND time <> 0 AND time NOT BETWEEN 600000000 AND 2506200000000) AS out_of_span
    FROM job_events
),
te AS (
    SELECT 'task_events' AS t, count(*) AS rows,
           count(*) FILTER (WHERE time IS NULL OR job_id IS NULL OR task_index IS NULL OR event_type IS NULL OR priority IS NULL) AS null_mandatory,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM task_events)) AS repeated_row,
           count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT BETWEEN 0 AND 8) AS unknown_code,
           count(*) FILTER (WHERE time IS NOT NULL AND time <> 0 AND time NOT BETWEEN 600000000 AND 2506200000000) AS out_of_span,
           count(*) FILTER (WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM fleet)) AS unknown_machine
    FROM task_events
),
tu AS (
    SELECT 'task_usage' AS t, count(*) AS rows,
           count(*) FILTER (WHERE start_time IS NULL OR end_time IS NULL OR job_id IS NULL OR task_index IS NULL OR machine_id IS NULL) AS null_mandatory,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM task_usage)) AS repeated_row,
           count(*) FILTER (WHERE (start_time IS NOT NULL AND start_time <> 0 AND start_time NOT BETWEEN 600000000 AND 2506200000000)
                              OR (end_time IS NOT NULL AND end_time <> 0 AND end_time NOT BETWEEN 600000000 AND 2506200000000)) AS out_of_span,
           count(*) FILTER (WHERE end_time <= start_time) AS bad_interval,
           count(*) FILTER (WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM fleet)) AS unknown_machine
    FROM task_usage
),
tc AS (
    SELECT 'task_constraints' AS t, count(*) AS rows,
           count(*) FILTER (WHERE time IS NULL OR job_id IS NULL OR task_index IS NULL OR comparison_operator IS NULL OR attribute_name IS NULL) AS null_mandatory,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM task_constraints)) AS repeated_row,
           count(*) FILTER (WHERE comparison_operator IS NOT NULL AND comparison_operator NOT BETWEEN 0 AND 3) AS unknown_code,
           count(*) FILTER (WHERE time IS NOT NULL AND time <> 0 AND time NOT BETWEEN 600000000 AND 2506200000000) AS out_of_span
    FROM task_constraints
)
SELECT t AS table_name, check_name, CAST(num_rows AS BIGINT) AS num_rows FROM (
    SELECT t, unnest(['rows', 'null_mandatory', 'repeated_row', 'unknown_code', 'out_of_span']) AS check_name,
           unnest([rows, null_mandatory, repeated_row, unknown_code, out_of_span]) AS num_rows FROM me
    UNION ALL
    SELECT t, unnest(['rows', 'null_mandatory', 'repeated_row', 'out_of_span']),
           unnest([rows, null_mandatory, repeated_row, out_of_span]) FROM ma
    UNION ALL
    SELECT t, unnest(['rows', 'null_mandatory', 'repeated_row', 'unknown_code', 'out_of_span']),
           unnest([rows, null_mandatory, repeated_row, unknown_code, out_of_span]) FROM je
    UNION ALL
    SELECT t, unnest(['rows', 'null_mandatory', 'repeated_row', 'unknown_code', 'out_of_span', 'unknown_machine']),
           unnest([rows, null_mandatory, repeated_row, unknown_code, out_of_span, unknown_machine]) FROM te
    UNION ALL
    SELECT t, unnest(['rows', 'null_mandatory', 'repeated_row', 'out_of_span', 'bad_interval', 'unknown_machine']),
           unnest([rows, null_mandatory, repeated_row, out_of_span, bad_interval, unknown_machine]) FROM tu
    UNION ALL
    SELECT t, unnest(['rows', 'null_mandatory', 'repeated_row', 'unknown_code', 'out_of_span']),
           unnest([rows, null_mandatory, repeated_row, unknown_code, out_of_span]) FROM tc
)
