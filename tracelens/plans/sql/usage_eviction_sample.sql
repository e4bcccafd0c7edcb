-- Machines with usage and evictions whose MD5 of '42:machine' is below 10% of 2^32.
WITH u AS (SELECT machine_id, avg(CAST(cpu_usage AS DOUBLE)) AS avg_cpu_usage FROM task_usage GROUP BY machine_id),
e AS (SELECT machine_id, CAST(count(*) AS BIGINT) AS num_evictions FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY machine_id)
SELECT u.machine_id, u.avg_cpu_usage, e.num_evictions FROM u JOIN e USING (machine_id)
WHERE CAST(('0x' || substr(md5('42:' || CAST(u.machine_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.1 * 4294967296
