WITH judged AS (
    SELECT full_path, snap_id, string_split(full_path, '/') AS pieces,
           'abcdefghijklmnopqrstuvwxyz' AS letters,
           CASE WHEN pieces[1] NOT LIKE '+_%' THEN 'no_pool'
                WHEN len(pieces) < 3 OR pieces[2] = '' THEN 'no_database'
                WHEN len(pieces) = 3 THEN 'no_type_folder'
                WHEN translate(pieces[3], letters, upper(letters))
                     <> translate(file_type, letters, upper(letters)) THEN 'wrong_type_folder'
           END AS reason
    FROM file_snapshots
)
SELECT full_path, reason, min(snap_id) AS first_snap_id, max(snap_id) AS last_snap_id,
       count(*) AS row_count
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
