WITH fits AS (
    SELECT name, date_trunc('second', arg_max(snap_timestamp, snap_id)) AS as_of,
           arg_max(total_mb, snap_id) AS total_mb, regr_slope(used, epoch_second) * 86400 AS per_day,
           avg(used) + regr_slope(used, epoch_second)
                     * (arg_max(epoch_second, snap_id) - avg(epoch_second)) AS used_now
    FROM readings
    WHERE name IS NOT NULL AND snap_timestamp IS NOT NULL AND used IS NOT NULL AND total_mb > 0
    GROUP BY name HAVING count(DISTINCT epoch_second) > 1
)
SELECT name, as_of, total_mb,
       CASE WHEN per_day > 0.001 THEN greatest(total_mb - used_now, 0) / per_day END AS days_to_full,
       CASE WHEN used_now + 365 * per_day - total_mb < 0.001 THEN 0
            ELSE used_now + 365 * per_day - total_mb END AS shortfall_mb
FROM fits
