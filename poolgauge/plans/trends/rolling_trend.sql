SELECT name, d.snap_day, count(*) AS readings,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN abs(regr_slope(p.used, p.day_number)) < 0.000001 THEN 0
            ELSE regr_slope(p.used, p.day_number) END AS slope_mb_per_day
FROM daily_readings d JOIN daily_readings p USING (name)
WHERE p.snap_day BETWEEN d.snap_day - 29 AND d.snap_day
GROUP BY name, d.snap_day
