WITH days AS (
    SELECT CAST(unnest(generate_series(min(snap_day), max(snap_day), INTERVAL 1 DAY)) AS DATE)
           AS snap_day
    FROM daily_runs
)
SELECT snap_day, count(DISTINCT s.snap_id) AS runs, d.snap_id AS daily_snap_id,
       count(DISTINCT name) AS pools_seen,
       count(DISTINCT name) FILTER (s.snap_id = d.snap_id) AS pools_reported,
       coalesce(bool_or(s.snap_timestamp > d.snap_timestamp), false) AS out_of_order
FROM days LEFT JOIN daily_runs d USING (snap_day)
LEFT JOIN snapshots s ON CAST(s.snap_timestamp AS DATE) = snap_day
LEFT JOIN pool_snapshots p ON p.snap_id = s.snap_id
GROUP BY snap_day, d.snap_id
