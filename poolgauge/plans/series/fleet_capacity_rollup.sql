SELECT snap_day, is_total, CASE WHEN NOT is_total THEN type END AS redundancy, count(*) AS pools,
       CAST(sum(total_mb) AS BIGINT) AS total_mb, CAST(sum(used) AS BIGINT) AS space_used,
       CAST(sum(usable_file_mb) AS BIGINT) AS usable_file_mb,
       count(*) FILTER (total_mb > 0 AND usable_file_mb * 10 < total_mb) AS low_pools
FROM daily_readings, (VALUES (false), (true)) levels (is_total) GROUP BY 1, 2, 3
