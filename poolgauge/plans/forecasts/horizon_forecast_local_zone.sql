-- The offset three hours earlier is the one in force before a change of the clocks.
WITH clocks AS (
    SELECT name, used, date_trunc('second', snap_timestamp) AS t,
           CASE WHEN hour(t) = 2 THEN INTERVAL 3 HOUR ELSE INTERVAL 0 HOUR END AS back,
           timezone('UTC', timezone('Europe/Berlin', t - back)) + back AS u
    FROM readings
),
fits AS (
    SELECT name, months,
           max(CASE WHEN CAST(t AS DATE) = last_day(t)
                    THEN t + INTERVAL 1 DAY + to_months(months) - INTERVAL 1 DAY
                    ELSE t + to_months(months) END) AS forecast_timestamp,
           max(epoch(CASE WHEN CAST(u AS DATE) = last_day(u)
                          THEN u + INTERVAL 1 DAY + to_months(months) - INTERVAL 1 DAY
                          ELSE u + to_months(months) END)) AS target,
           regr_avgx(used, epoch(u)) AS mean_x, regr_avgy(used, epoch(u)) AS mean_y,
           CASE WHEN count(DISTINCT u) FILTER (used IS NOT NULL) > 1
                THEN regr_slope(used, epoch(u)) END AS slope
    FROM clocks, horizons GROUP BY name, months
)
SELECT name, months, forecast_timestamp, CAST(target AS BIGINT) AS target_epoch,
       mean_y + slope * (target - mean_x) AS forecasted_space
FROM fits
