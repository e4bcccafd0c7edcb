-- 30 equal-width bins of the per-job spread ratio.
WITH j AS (
    SELECT CAST(count(DISTINCT machine_id) AS DOUBLE) / count(*) AS v
    FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL GROUP BY job_id
),
rng AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM j HAVING count(v) > 0
),
edges AS (
    SELECT CAST(b AS INTEGER) AS bin, lo + b * ((hi - lo) / 30.0) AS lower, lo + (b + 1) * ((hi - lo) / 30.0) AS upper
    FROM rng, range(30) t(b)
)
SELECT e.bin, e.lower, e.upper,
       CAST((SELECT count(*) FROM j WHERE (v >= e.lower AND v < e.upper) OR (e.bin = 29 AND v >= e.upper)) AS BIGINT) AS count
FROM edges e
