SELECT coalesce(db_name, 'Unknown') AS db_name, file_number, full_path, snaptime, file_type,
       block_size, blocks, bytes, space_allocated
FROM file_snapshots JOIN (SELECT * FROM daily_runs ORDER BY snap_id LIMIT 100) USING (snap_id)
