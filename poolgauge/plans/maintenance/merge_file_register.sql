WITH known AS (
    SELECT group_number, file_number, incarnation, max(space_allocated) AS old_space
    FROM file_rows WHERE snap_id = (SELECT max(snap_id) FROM file_runs) GROUP BY ALL
),
live AS (
    SELECT group_number, file_number, incarnation, max(space) AS new_space FROM src_file GROUP BY ALL
)
SELECT group_number, file_number, incarnation, old_space, new_space,
       CASE WHEN known.group_number IS NULL THEN 'created'
            WHEN live.group_number IS NULL THEN 'dropped'
            WHEN old_space IS DISTINCT FROM new_space THEN 'resized'
            ELSE 'unchanged' END AS state
FROM known FULL JOIN live USING (group_number, file_number, incarnation)
