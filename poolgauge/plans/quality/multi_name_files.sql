SELECT snap_id, group_number, file_number, incarnation, count(*) AS row_count,
       count(DISTINCT full_path) AS path_count, min(full_path) AS first_path,
       CAST(sum(coalesce(space_allocated, 0)) - max(coalesce(space_allocated, 0)) AS BIGINT)
           AS overcounted_bytes
FROM file_rows GROUP BY ALL HAVING count(*) > 1
