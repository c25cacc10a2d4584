WITH totals AS (
    SELECT snap_id, group_number, count(*) AS file_count, CAST(sum(size) AS BIGINT) AS size
    FROM file_sizes GROUP BY ALL
)
SELECT snap_id, group_number, name, coalesce(file_count, 0) AS files, coalesce(size, 0) AS file_bytes,
       (total_mb - free_mb) * 1048576 AS taken_bytes, taken_bytes - file_bytes AS unexplained_bytes
FROM pool_snapshots LEFT JOIN totals USING (snap_id, group_number)
WHERE snap_id IN (SELECT snap_id FROM file_snapshots)
