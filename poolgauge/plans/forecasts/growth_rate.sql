SELECT name, first_snap_id, last_snap_id, CAST(days_measured AS INTEGER) AS days_measured,
       growth_mb, growth_mb / nullif(days_measured, 0) AS mb_per_day
FROM endpoint_pairs
