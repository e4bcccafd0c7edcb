-- Pearson correlation over every (event row, usage row) pair of a task.
WITH l AS (
    SELECT job_id, task_index, CAST(cpu_request AS DOUBLE) AS x1, CAST(memory_request AS DOUBLE) AS x2
    FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND cpu_request IS NOT NULL AND memory_request IS NOT NULL
),
r AS (
    SELECT job_id, task_index, CAST(cpu_usage AS DOUBLE) AS y1, CAST(canonical_memory_usage AS DOUBLE) AS y2
    FROM task_usage WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND cpu_usage IS NOT NULL AND canonical_memory_usage IS NOT NULL
),
p AS (SELECT x1, x2, y1, y2 FROM l JOIN r USING (job_id, task_index))
SELECT CASE WHEN count(*) >= 2 AND min(x1) < max(x1) AND min(y1) < max(y1)
            THEN covar_pop(x1, y1) / (stddev_pop(x1) * stddev_pop(y1)) END AS cpu_corr,
       CASE WHEN count(*) >= 2 AND min(x2) < max(x2) AND min(y2) < max(y2)
            THEN covar_pop(x2, y2) / (stddev_pop(x2) * stddev_pop(y2)) END AS memory_corr
FROM p
