WITH days AS (
    SELECT name,
           CAST(unnest(generate_series(min(snap_day), max(snap_day), INTERVAL 1 DAY)) AS DATE)
               AS snap_day
    FROM daily_readings GROUP BY name
)
SELECT d.name, d.snap_day, used AS space_used, r.snap_day < d.snap_day AS carried,
       used - lag(used) OVER by_day AS change_mb,
       avg(used) OVER (by_day ROWS 6 PRECEDING) AS avg_7d_mb
FROM days d ASOF JOIN daily_readings r ON d.name = r.name AND d.snap_day >= r.snap_day
WINDOW by_day AS (PARTITION BY d.name ORDER BY d.snap_day)
