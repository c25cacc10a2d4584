WITH states AS (SELECT * FROM file_sizes JOIN file_days USING (snap_id)),
earlier AS (
    SELECT group_number, file_number, incarnation, snap_day AS previous_day, next_day AS snap_day,
           size AS was
    FROM states WHERE next_day IS NOT NULL
),
later AS (SELECT * FROM states WHERE previous_day IS NOT NULL)
SELECT snap_day, group_number,
       CASE WHEN was IS NULL THEN 'created' WHEN size IS NULL THEN 'dropped'
            WHEN size > was THEN 'grown' ELSE 'shrunk' END AS change_kind,
       previous_day, count(*) AS files,
       CAST(sum(coalesce(size, 0) - coalesce(was, 0)) AS BIGINT) AS delta_bytes
FROM earlier FULL JOIN later USING (group_number, file_number, incarnation, previous_day, snap_day)
WHERE was IS DISTINCT FROM size GROUP BY ALL
