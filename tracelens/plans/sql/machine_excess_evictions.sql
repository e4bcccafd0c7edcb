-- Evictions per machine against those expected from its placements' priorities.
WITH placed AS (
    {placement_history}
),
rates AS (
    SELECT priority, avg(CASE WHEN outcome = 2 THEN 1.0 ELSE 0.0 END) AS rate FROM placed GROUP BY priority
)
SELECT machine_id, count(*) AS num_placements, count(*) FILTER (WHERE outcome = 2) AS num_evictions,
       sum(rate) AS expected_evictions, count(*) FILTER (WHERE outcome = 2) / nullif(sum(rate), 0) AS eviction_ratio
FROM placed p JOIN rates r ON p.priority IS NOT DISTINCT FROM r.priority
GROUP BY machine_id
