WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY snap_id)
            - row_number() OVER (PARTITION BY name, group_number, type, total_mb ORDER BY snap_id)
           AS stretch
    FROM readings WHERE name IS NOT NULL AND snap_timestamp IS NOT NULL AND total_mb > 0
)
SELECT name, min(snap_id) AS first_snap_id, group_number, type, total_mb,
       arg_min(snap_timestamp, snap_id) AS valid_from,
       lead(arg_min(snap_timestamp, snap_id)) OVER in_order AS valid_to, count(*) AS readings,
       total_mb - lag(total_mb) OVER in_order AS added_mb
FROM numbered GROUP BY name, group_number, type, total_mb, stretch
WINDOW in_order AS (PARTITION BY name ORDER BY min(snap_id))
