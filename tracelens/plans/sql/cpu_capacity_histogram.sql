-- 20 equal-width bins over [min, max] of per-machine capacity; the maximum in the last bin.
WITH cap AS (
    SELECT cpu_capacity AS v FROM (
        SELECT machine_id, CAST(cpu_capacity AS DOUBLE) AS cpu_capacity,
               row_number() OVER (PARTITION BY machine_id ORDER BY time, cpu_capacity) AS rn
        FROM machine_events
        WHERE event_type = 0 AND machine_id IS NOT NULL AND cpu_capacity IS NOT NULL
    ) WHERE rn = 1
),
rng AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM cap HAVING count(v) > 0
),
edges AS (
    SELECT CAST(b AS INTEGER) AS bin, lo + b * ((hi - lo) / 20.0) AS lower, lo + (b + 1) * ((hi - lo) / 20.0) AS upper
    FROM rng, range(20) t(b)
)
SELECT e.bin, e.lower, e.upper,
       CAST((SELECT count(*) FROM cap WHERE (v >= e.lower AND v < e.upper) OR (e.bin = 19 AND v >= e.upper)) AS BIGINT) AS count
FROM edges e
