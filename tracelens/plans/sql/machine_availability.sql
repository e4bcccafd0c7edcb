-- Up time within the span per machine, from ADD rows to the next ADD/REMOVE row.
WITH rows AS (
    SELECT DISTINCT machine_id, time, event_type FROM machine_events
    WHERE event_type IN (0, 1) AND machine_id IS NOT NULL
),
seq AS (
    SELECT machine_id, time, event_type,
           lead(time) OVER w AS next_time, lead(event_type) OVER w AS next_type
    FROM rows WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type DESC)
),
spans AS (
    SELECT machine_id, event_type, next_type,
           least(greatest(time, 600000000), 2506200000000) AS s,
           CASE WHEN next_time IS NULL THEN 2506200000000
                ELSE least(greatest(next_time, 600000000), 2506200000000) END AS e
    FROM seq
)
SELECT machine_id,
       CAST(sum(CASE WHEN event_type = 0 THEN greatest(e - s, 0) ELSE 0 END) AS BIGINT) AS up_time,
       CAST(sum(CASE WHEN event_type = 0 THEN greatest(e - s, 0) ELSE 0 END) AS DOUBLE) / 2505600000000 AS availability,
       CAST(count(*) FILTER (WHERE event_type = 1 AND next_type = 0) AS BIGINT) AS num_outages
FROM spans GROUP BY machine_id
