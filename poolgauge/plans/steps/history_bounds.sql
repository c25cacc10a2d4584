SELECT min(snap_timestamp) AS min_timestamp, max(snap_timestamp) AS max_timestamp FROM readings
