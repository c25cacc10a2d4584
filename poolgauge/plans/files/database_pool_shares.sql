WITH sums AS (
    SELECT group_number, coalesce(db_name, 'Unknown') AS db_name, count(*) AS files,
           CAST(coalesce(sum(space_allocated), 0) AS BIGINT) AS space_allocated
    FROM least_file_rows WHERE snap_id = (SELECT max(snap_id) FROM file_runs) GROUP BY ALL
)
SELECT *, space_allocated / nullif(sum(space_allocated) OVER pool, 0) AS pool_share,
       CAST(rank() OVER (pool ORDER BY space_allocated DESC) AS INTEGER) AS space_rank
FROM sums WINDOW pool AS (PARTITION BY group_number)
