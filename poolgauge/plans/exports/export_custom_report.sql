SELECT report, header, array_to_string([
    if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
    FOR field IN fields], ',') AS line
FROM (
    SELECT 'pool_usage' AS report, 'Pool,SnapTime,Redundancy,"Used, MB"' AS header,
           [name, snaptime, type, CAST(total_mb - usable_file_mb AS VARCHAR)] AS fields
    FROM pool_snapshots JOIN daily_runs USING (snap_id)
    UNION ALL
    SELECT 'file_overhead', 'DB Name,FullPath,SnapTime,Overhead',
           [db_name, full_path, snaptime, CAST(space_allocated - bytes AS VARCHAR)]
    FROM file_snapshots JOIN daily_runs USING (snap_id)
)
