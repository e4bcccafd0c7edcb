-- Current value of every (machine, attribute) as of 1300000000000, deletions removed.
SELECT machine_id, attribute_name, attribute_value FROM (
    SELECT machine_id, attribute_name, attribute_value, attribute_deleted,
           row_number() OVER (PARTITION BY machine_id, attribute_name
                              ORDER BY time DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
    FROM machine_attributes WHERE time <= 1300000000000
) WHERE rn = 1 AND NOT attribute_deleted
