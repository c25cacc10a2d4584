SELECT (SELECT coalesce(max(snap_id), 0) + 1 FROM snapshots) AS snap_id,
       TIMESTAMP '2024-03-15 00:00:00' AS snap_timestamp, group_number, file_number, incarnation,
       db_name, full_path, block_size, blocks, bytes, space AS space_allocated, type AS file_type
FROM live_files
