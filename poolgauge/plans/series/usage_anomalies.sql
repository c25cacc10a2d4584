WITH changes AS (
    SELECT d.name, d.snap_day, d.used - p.used AS change_mb,
           quantile_disc(d.used - p.used, 0.5) OVER (PARTITION BY d.name) AS median_mb
    FROM daily_readings d JOIN daily_readings p ON p.name = d.name AND p.snap_day = d.snap_day - 1
)
SELECT *, quantile_disc(abs(change_mb - median_mb), 0.5) OVER (PARTITION BY name) AS mad_mb
FROM changes QUALIFY abs(change_mb - median_mb) > 10 * greatest(mad_mb, 1)
