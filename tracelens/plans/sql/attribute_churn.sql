-- Per attribute: machines that had it, changes after each machine's first row, deletions, changes per machine.
WITH rows AS (SELECT DISTINCT * FROM machine_attributes),
pm AS (
    SELECT machine_id, attribute_name, count(*) AS n, count(*) FILTER (WHERE attribute_deleted) AS d
    FROM rows GROUP BY 1, 2
)
SELECT attribute_name, CAST(count(*) AS BIGINT) AS num_machines, CAST(sum(n - 1) AS BIGINT) AS num_changes,
       CAST(sum(d) AS BIGINT) AS num_deletions, CAST(sum(n - 1) AS DOUBLE) / count(*) AS changes_per_machine
FROM pm GROUP BY attribute_name
