WITH below AS (
    SELECT array_to_string(['+' || pool_name] || levels[:depth], '/') AS dir_path,
           CAST(depth AS INTEGER) AS depth, group_number, file_number, incarnation,
           coalesce(max(space), 0) AS size
    FROM (SELECT *, unnest(range(len(levels))) AS depth FROM live_files)
    WHERE group_number IS NOT NULL GROUP BY ALL
)
SELECT dir_path, depth, count(*) AS files, CAST(sum(size) AS BIGINT) AS space_allocated
FROM below GROUP BY ALL
