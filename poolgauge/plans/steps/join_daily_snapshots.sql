SELECT * EXCLUDE (snaptime) FROM pool_snapshots JOIN daily_runs USING (snap_id)
