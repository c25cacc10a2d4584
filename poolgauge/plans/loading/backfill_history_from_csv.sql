SELECT name, snap_timestamp, total_mb, free_mb, required_mirror_free_mb, usable_file_mb,
       'stored' AS origin
FROM readings
UNION ALL
SELECT * EXCLUDE (report_id, line_no), 'csv' FROM valid_lines v
WHERE name IS NOT NULL AND snap_timestamp IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM readings r WHERE r.name = v.name AND r.epoch_second = epoch(v.snap_timestamp)
)
QUALIFY row_number() OVER (PARTITION BY name, snap_timestamp ORDER BY report_id DESC, line_no DESC) = 1
