WITH grown AS (
    SELECT group_number, file_number, incarnation, arg_max_null(least_path, snap_day) AS full_path,
           arg_min(size, snap_day) AS first_bytes, arg_max(size, snap_day) AS last_bytes,
           last_bytes - first_bytes AS growth_bytes
    FROM file_sizes JOIN file_days USING (snap_id)
    GROUP BY group_number, file_number, incarnation
    HAVING max(snap_day) = (SELECT max(snap_day) FROM file_days)
)
SELECT group_number,
       CAST(row_number() OVER (
           PARTITION BY group_number ORDER BY growth_bytes DESC, file_number, incarnation
       ) AS INTEGER) AS growth_rank,
       * EXCLUDE (group_number)
FROM grown WHERE growth_bytes > 0 QUALIFY growth_rank <= 10
