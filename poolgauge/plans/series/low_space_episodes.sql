WITH judged AS (
    SELECT *, usable_file_mb * 10 < total_mb AS low, lead(snap_timestamp) OVER by_run AS next_time,
           count(*) FILTER (usable_file_mb * 10 >= total_mb) OVER by_run AS healthy_so_far
    FROM readings
    WHERE name IS NOT NULL AND snap_timestamp IS NOT NULL AND used IS NOT NULL AND total_mb > 0
    WINDOW by_run AS (PARTITION BY name ORDER BY snap_id)
)
SELECT name, min(snap_id) AS first_snap_id, arg_min(snap_timestamp, snap_id) AS started_at,
       arg_max_null(next_time, snap_id) AS recovered_at, count(*) AS readings,
       min(usable_file_mb) AS min_usable_mb
FROM judged WHERE low GROUP BY name, healthy_so_far
