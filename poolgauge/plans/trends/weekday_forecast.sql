WITH centred AS (
    SELECT *, isodow(snap_day) AS weekday, count(*) OVER alike AS alike_days,
           avg(day_number) OVER alike AS mean_x, avg(used) OVER alike AS mean_y
    FROM daily_readings WINDOW alike AS (PARTITION BY name, isodow(snap_day))
),
fits AS (
    SELECT name, max(snap_day) AS latest, regr_slope(used - mean_y, day_number - mean_x) AS slope
    FROM centred GROUP BY name HAVING count(DISTINCT weekday) = 7 AND min(alike_days) > 1
),
days AS (
    SELECT name, slope, latest + CAST(ahead AS INTEGER) AS forecast_day,
           isodow(forecast_day) AS weekday
    FROM fits, generate_series(1, 14) steps (ahead)
)
SELECT name, forecast_day, mean_y + slope * (forecast_day - DATE '1970-01-01' - mean_x) AS forecast_mb
FROM days JOIN (SELECT DISTINCT name, weekday, mean_x, mean_y FROM centred) USING (name, weekday)
