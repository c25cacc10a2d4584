WITH key_counts AS (
    SELECT 'snapshot_id' AS rule_name, snap_id, snap_id IS NULL AS incomplete, count(*) AS row_count
    FROM snapshots GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'pool_number' AS rule_name, snap_id, group_number,
           snap_id IS NULL OR group_number IS NULL AS incomplete, count(*) AS row_count
    FROM pool_snapshots GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'pool_name' AS rule_name, snap_id, name, false AS incomplete, count(*) AS row_count
    FROM pool_snapshots GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'file_key' AS rule_name, snap_id, group_number, file_number, incarnation,
           list_count([snap_id, group_number, file_number, incarnation]) < 4 AS incomplete,
           count(*) AS row_count
    FROM file_snapshots GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'feed_key' AS rule_name, snap_id, group_number,
           snap_id IS NULL OR group_number IS NULL AS incomplete, count(*) AS row_count
    FROM pool_feed GROUP BY ALL
)
SELECT rule_name, snap_id, group_number, name, file_number, incarnation, row_count,
       if(incomplete, 'null_key', 'repeated') AS problem
FROM key_counts WHERE incomplete OR row_count > 1
