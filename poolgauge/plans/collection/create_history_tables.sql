WITH counts AS (
    SELECT 'snapshots' AS table_name, count(*) AS row_count,
           ['snap_id', 'snap_timestamp'] AS names, [count(snap_id), count(snap_timestamp)] AS filled
    FROM snapshots
    UNION ALL
    SELECT 'pool_snapshots', count(*),
           ['group_number', 'name', 'sector_size', 'snap_id', 'block_size', 'allocation_unit_size',
            'type', 'total_mb', 'free_mb', 'required_mirror_free_mb', 'usable_file_mb'],
           [count(group_number), count(name), count(sector_size), count(snap_id), count(block_size),
            count(allocation_unit_size), count(type), count(total_mb), count(free_mb),
            count(required_mirror_free_mb), count(usable_file_mb)]
    FROM pool_snapshots
    UNION ALL
    SELECT 'file_snapshots', count(*),
           ['group_number', 'file_number', 'incarnation', 'snap_id', 'db_name', 'full_path',
            'block_size', 'blocks', 'bytes', 'space_allocated', 'file_type'],
           [count(group_number), count(file_number), count(incarnation), count(snap_id),
            count(db_name), count(full_path), count(block_size), count(blocks), count(bytes),
            count(space_allocated), count(file_type)]
    FROM file_snapshots
    UNION ALL
    SELECT 'pool_history', 0,
           ['name', 'snap_timestamp', 'total_mb', 'free_mb', 'required_mirror_free_mb',
            'usable_file_mb'],
           [0, 0, 0, 0, 0, 0]
)
SELECT table_name, unnest(names) AS column_name,
       CAST(generate_subscripts(names, 1) AS INTEGER) AS position, row_count,
       row_count - unnest(filled) AS null_count
FROM counts
