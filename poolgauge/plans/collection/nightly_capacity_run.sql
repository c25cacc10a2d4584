WITH earlier AS (SELECT DISTINCT ON (name) name, snap_id, used FROM readings ORDER BY snap_id DESC)
SELECT name, (SELECT coalesce(max(snap_id), 0) + 1 FROM snapshots) AS snap_id, total_mb,
       usable_file_mb, total_mb - usable_file_mb AS space_used, earlier.snap_id AS previous_snap_id,
       total_mb - usable_file_mb - used AS change_mb
FROM src_pool LEFT JOIN earlier USING (name)
