SELECT 'pool_layout' AS report, snap_id,
       concat(name, ',', snaptime, ',', type, ',', sector_size, ',', allocation_unit_size, ',',
              total_mb) AS line
FROM pool_snapshots JOIN daily_runs USING (snap_id)
UNION ALL
SELECT 'file_sizes', snap_id, concat(full_path, ',', snaptime, ',', file_type, ',', bytes)
FROM file_snapshots JOIN daily_runs USING (snap_id)
