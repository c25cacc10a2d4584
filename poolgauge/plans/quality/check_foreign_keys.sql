SELECT 'file_pool' AS rule_name, snap_id, group_number, full_path AS object_name
FROM file_snapshots ANTI JOIN pool_snapshots USING (group_number, snap_id)
WHERE group_number IS NOT NULL
UNION ALL
SELECT 'file_snapshot', snap_id, group_number, full_path
FROM file_snapshots ANTI JOIN snapshots USING (snap_id)
UNION ALL
SELECT 'pool_snapshot', snap_id, group_number, name
FROM pool_snapshots ANTI JOIN snapshots USING (snap_id)
