SELECT name AS diskgroup, snaptime, format('{:,}', total_mb) AS total_mb,
       format('{:,}', free_mb) AS free_mb,
       format('{:,}', required_mirror_free_mb) AS required_mirror_free_mb,
       format('{:,}', usable_file_mb) AS usable_file_mb
FROM pool_snapshots JOIN daily_runs USING (snap_id)
