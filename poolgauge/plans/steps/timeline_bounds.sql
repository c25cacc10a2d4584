SELECT *, min(snap_timestamp) OVER () AS min_timestamp, max(snap_timestamp) OVER () AS max_timestamp
FROM timeline
