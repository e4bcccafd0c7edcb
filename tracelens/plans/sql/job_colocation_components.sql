-- Components of jobs linked by placements overlapping on one machine (brute force over pairs).
WITH RECURSIVE rows AS (SELECT DISTINCT * FROM task_events),
seq AS (
    SELECT job_id, task_index, machine_id, event_type, time,
           lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time, event_type DESC, machine_id NULLS FIRST) AS next_time
    FROM rows WHERE event_type BETWEEN 1 AND 6
),
placements AS (
    SELECT job_id, machine_id, time AS s, coalesce(next_time, 2506200000000) AS e
    FROM seq WHERE event_type = 1 AND machine_id IS NOT NULL
),
jobs AS (SELECT DISTINCT job_id FROM placements),
edges AS (
    SELECT DISTINCT a.job_id AS src, b.job_id AS dst
    FROM placements a JOIN placements b ON a.machine_id = b.machine_id AND a.job_id <> b.job_id
    WHERE least(a.e, b.e) - greatest(a.s, b.s) > 0
),
reach(node, label) AS (
    SELECT job_id, job_id FROM jobs
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
),
comp AS (SELECT node AS job_id, min(label) AS component FROM reach GROUP BY node)
SELECT c.job_id, c.component, CAST(count(*) OVER (PARTITION BY c.component) AS BIGINT) AS component_size FROM comp c
