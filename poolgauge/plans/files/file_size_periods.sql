WITH runs AS (SELECT snap_id, lead(snap_id) OVER (ORDER BY snap_id) AS next_id FROM file_runs),
marked AS (
    SELECT *, lag(next_id) OVER by_run = snap_id AND lag(size) OVER by_run = size AS continues
    FROM file_sizes JOIN runs USING (snap_id)
    WINDOW by_run AS (PARTITION BY group_number, file_number, incarnation ORDER BY snap_id)
),
started AS (
    SELECT *, max(snap_id) FILTER (continues IS NOT TRUE) OVER (
               PARTITION BY group_number, file_number, incarnation ORDER BY snap_id
           ) AS from_snap_id
    FROM marked
)
SELECT group_number, file_number, incarnation, from_snap_id,
       arg_max_null(next_id, snap_id) AS until_snap_id, size AS space_allocated, count(*) AS runs
FROM started GROUP BY ALL
