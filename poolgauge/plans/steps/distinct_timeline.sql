SELECT DISTINCT name, CAST(snap_timestamp AS DATE) AS snap_day, space_used FROM timeline
