SELECT name, first_used, last_used, CAST(days_measured AS INTEGER) AS days_measured, total_mb,
       usable_file_mb
FROM endpoint_pairs
