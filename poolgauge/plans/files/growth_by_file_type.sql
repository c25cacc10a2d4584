SELECT snap_day, coalesce(db_name, 'Unknown') AS db_name, file_type, count(*) AS files,
       CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(space_allocated) AS BIGINT) AS space_allocated
FROM least_growth_rows GROUP BY ALL
