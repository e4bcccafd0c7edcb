-- Correlation of per-machine usage measures (NULL as 0) with eviction counts, machines with evictions.
WITH u AS (
    SELECT machine_id, coalesce(avg(CAST(cpu_usage AS DOUBLE)), 0) AS a, coalesce(max(CAST(maximum_cpu_usage AS DOUBLE)), 0) AS m,
           coalesce(avg(CAST(canonical_memory_usage AS DOUBLE)), 0) AS mem
    FROM task_usage GROUP BY machine_id
),
e AS (SELECT machine_id, CAST(count(*) AS DOUBLE) AS n FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY machine_id),
p AS (SELECT * FROM u JOIN e USING (machine_id))
SELECT CASE WHEN stddev_pop(a) * stddev_pop(n) > 0 THEN covar_pop(a, n) / (stddev_pop(a) * stddev_pop(n)) END AS avg_cpu_corr,
       CASE WHEN stddev_pop(m) * stddev_pop(n) > 0 THEN covar_pop(m, n) / (stddev_pop(m) * stddev_pop(n)) END AS max_cpu_corr,
       CASE WHEN stddev_pop(mem) * stddev_pop(n) > 0 THEN covar_pop(mem, n) / (stddev_pop(mem) * stddev_pop(n)) END AS avg_memory_corr
FROM p
