WITH cutoff AS (SELECT max(snap_day) - 90 FROM daily_readings),
fits AS (
    SELECT name, count(*) AS train_days, regr_slope(used, day_number) AS slope,
           avg(day_number) AS mean_x, avg(used) AS mean_y, arg_max(used, snap_day) AS last_used
    FROM daily_readings WHERE snap_day <= (FROM cutoff) GROUP BY name HAVING count(*) > 1
),
scores AS (
    SELECT name, train_days, count(*) AS test_days,
           avg(mean_y + slope * (day_number - mean_x) - used) AS bias,
           avg(abs(mean_y + slope * (day_number - mean_x) - used)) AS mae,
           avg(abs(last_used - used)) AS naive
    FROM daily_readings JOIN fits USING (name) WHERE snap_day > (FROM cutoff) GROUP BY ALL
)
SELECT name, train_days, test_days, if(abs(bias) < 0.001, 0, bias) AS bias_mb,
       if(mae < 0.001, 0, mae) AS mae_mb, if(naive < 0.001, 0, naive) AS naive_mae_mb
FROM scores
