-- Per machine with outages: count, total and longest downtime, gaps between outage starts.
WITH down AS (
    SELECT machine_id, time AS down_time, next_time - time AS downtime FROM (
        SELECT machine_id, time, event_type, lead(event_type) OVER w AS next_type, lead(time) OVER w AS next_time
        FROM machine_events WHERE event_type IN (0, 1) AND machine_id IS NOT NULL
        WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type DESC)
    ) WHERE event_type = 1 AND next_type = 0
),
gaps AS (SELECT *, lead(down_time) OVER (PARTITION BY machine_id ORDER BY down_time) - down_time AS gap FROM down)
SELECT machine_id, CAST(count(*) AS BIGINT) AS num_outages, CAST(sum(downtime) AS BIGINT) AS total_downtime,
       max(downtime) AS max_downtime, avg(CAST(gap AS DOUBLE)) / 1000000.0 AS mean_gap_seconds, min(gap) AS min_gap
FROM gaps GROUP BY machine_id
