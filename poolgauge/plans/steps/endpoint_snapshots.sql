SELECT name, snap_timestamp, total_mb, free_mb, required_mirror_free_mb, usable_file_mb, endpoint
FROM readings JOIN (
    SELECT min(snap_timestamp) AS snap_timestamp, 'first' AS endpoint FROM readings
    UNION ALL
    SELECT max(snap_timestamp), 'last' FROM readings
) USING (snap_timestamp)
