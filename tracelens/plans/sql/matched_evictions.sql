-- Each evicted placement beside the most similar one that was not evicted, with both peaks at the same age.
WITH placed AS (
    SELECT *, coalesce(end_time, greatest(2506200000000, start_time)) - start_time AS length
    FROM ({placement_history}) WHERE start_time > 0
),
evicted AS (SELECT * FROM placed WHERE outcome = 2),
pairs AS (
    SELECT e.job_id, e.task_index, e.start_time, e.machine_id, e.length,
           arg_min(p, (abs(p.start_time - e.start_time), p.start_time, p.job_id, p.task_index)) FILTER (WHERE p.job_id IS NOT NULL) AS m
    FROM evicted e LEFT JOIN placed p
      ON p.outcome IS DISTINCT FROM 2 AND p.priority = e.priority AND p.cpu_request IS NOT DISTINCT FROM e.cpu_request AND p.length >= e.length
    GROUP BY ALL
),
stretches AS (
    SELECT job_id, task_index, start_time, m.job_id AS match_job_id, m.task_index AS match_task_index, m.start_time AS match_start_time,
           machine_id, m.machine_id AS match_machine_id, greatest(length - 300000000, 0) AS since, length AS until
    FROM pairs
),
own AS (
    SELECT s.job_id, s.task_index, s.start_time, max(CAST(u.maximum_cpu_usage AS DOUBLE)) AS cpu, max(CAST(u.maximum_memory_usage AS DOUBLE)) AS memory
    FROM stretches s JOIN task_usage u
      ON u.job_id = s.job_id AND u.task_index = s.task_index AND u.machine_id = s.machine_id
     AND least(u.end_time, s.start_time + until) > greatest(u.start_time, s.start_time + since)
    GROUP BY ALL
),
other AS (
    SELECT s.job_id, s.task_index, s.start_time, max(CAST(u.maximum_cpu_usage AS DOUBLE)) AS cpu, max(CAST(u.maximum_memory_usage AS DOUBLE)) AS memory
    FROM stretches s JOIN task_usage u
      ON u.job_id = s.match_job_id AND u.task_index = s.match_task_index AND u.machine_id = s.match_machine_id
     AND least(u.end_time, s.match_start_time + until) > greatest(u.start_time, s.match_start_time + since)
    GROUP BY ALL
)
SELECT s.job_id, s.task_index, s.start_time, match_job_id, match_task_index, match_start_time,
       own.cpu AS peak_cpu, other.cpu AS match_peak_cpu, own.memory AS peak_memory, other.memory AS match_peak_memory
FROM stretches s LEFT JOIN own USING (job_id, task_index, start_time) LEFT JOIN other USING (job_id, task_index, start_time)
