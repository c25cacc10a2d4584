SELECT name AS diskgroup, snaptime, total_mb, free_mb, required_mirror_free_mb, usable_file_mb
FROM pool_snapshots JOIN daily_runs USING (snap_id)
