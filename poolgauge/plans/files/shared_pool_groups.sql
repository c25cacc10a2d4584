WITH RECURSIVE members AS (
    SELECT DISTINCT group_number, db_name FROM file_snapshots
    WHERE snap_id = (SELECT max(snap_id) FROM file_runs) AND group_number IS NOT NULL
),
connected (pool, other) AS (
    SELECT group_number, group_number FROM members
    UNION
    SELECT pool, far.group_number
    FROM connected JOIN members near ON near.group_number = other JOIN members far USING (db_name)
)
SELECT pool AS group_number, min(other) AS component_id, count(DISTINCT other) AS pool_count,
       count(DISTINCT db_name) AS database_count
FROM connected JOIN members ON members.group_number = other GROUP BY pool
