WITH verdicts AS (
    SELECT snap_id,
           unnest(['pool_size_missing', 'pool_offline', 'free_over_total', 'reserve_short'])
               AS rule_name,
           unnest([total_mb IS NULL OR usable_file_mb IS NULL, total_mb <= 0, free_mb > total_mb,
                   usable_file_mb < 0]) AS broken
    FROM pool_snapshots
    UNION ALL
    SELECT snap_id,
           unnest(['file_size_missing', 'bytes_mismatch', 'under_allocated', 'long_path',
                   'long_db_name']),
           unnest([bytes IS NULL OR space_allocated IS NULL,
                   bytes <> CAST(blocks AS HUGEINT) * block_size, space_allocated < bytes,
                   length(full_path) > 200, length(db_name) > 15])
    FROM file_snapshots
)
SELECT snap_id, rule_name, count(*) FILTER (broken) AS bad_rows, count(*) AS checked_rows
FROM verdicts GROUP BY snap_id, rule_name HAVING bad_rows > 0
