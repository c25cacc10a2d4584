WITH months AS (
    SELECT name, CAST(date_trunc('month', snap_timestamp) AS DATE) AS month_start,
           count(*) AS readings, arg_min(used, snap_id) AS open_mb, arg_max(used, snap_id) AS close_mb,
           max(used) AS peak_mb, first(snap_timestamp ORDER BY used DESC, snap_timestamp) AS peak_at
    FROM readings WHERE name IS NOT NULL AND snap_timestamp IS NOT NULL AND used IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.close_mb - earlier.close_mb AS growth_mb
FROM months m LEFT JOIN months earlier
  ON earlier.name = m.name AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
