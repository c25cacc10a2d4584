WITH fits AS (
    SELECT name, count(*) AS n, max(snap_day) AS latest, regr_slope(used, day_number) AS slope,
           avg(day_number) AS mean_x, avg(used) AS mean_y, regr_sxx(used, day_number) AS spread
    FROM daily_readings GROUP BY name HAVING count(*) > 2
),
misses AS (
    SELECT name, sum((used - mean_y - slope * (day_number - mean_x)) ** 2) AS residuals
    FROM daily_readings JOIN fits USING (name) GROUP BY name
),
forecasts AS (
    SELECT name, months, CAST(latest + to_months(months) AS DATE) AS shifted,
           if(latest = last_day(latest), last_day(shifted), shifted) AS forecast_day,
           forecast_day - DATE '1970-01-01' - mean_x AS distance,
           mean_y + slope * distance AS forecast_mb,
           1.96 * sqrt(residuals / (n - 2) * (1 + 1 / n + distance ** 2 / spread)) AS margin
    FROM fits JOIN misses USING (name), horizons
)
SELECT name, months, forecast_day, forecast_mb, forecast_mb - margin AS lower_mb,
       forecast_mb + margin AS upper_mb
FROM forecasts
