WITH runs AS (
    SELECT snap_id, snap_id IN (SELECT snap_id FROM daily_runs) AS kept,
           snap_id IN (SELECT snap_id FROM snapshots) AS has_header,
           (SELECT count(*) FROM pool_snapshots p WHERE p.snap_id = ids.snap_id) AS pool_rows,
           (SELECT count(*) FROM file_snapshots f WHERE f.snap_id = ids.snap_id) AS file_rows
    FROM (
        SELECT snap_id FROM snapshots
        UNION SELECT snap_id FROM pool_snapshots
        UNION SELECT snap_id FROM file_snapshots
    ) ids
)
SELECT snap_id,
       CASE WHEN kept THEN 'kept' WHEN has_header THEN 'superseded' ELSE 'headerless' END AS outcome,
       pool_rows, file_rows, if(kept, pool_rows, 0) AS pool_rows_after,
       if(kept, file_rows, 0) AS file_rows_after
FROM runs
