SELECT t.name, forecast_year, mean_y + slope * (epoch(target) - mean_x) AS forecasted_space
FROM (
    SELECT name, max(snap_timestamp) + INTERVAL 1 YEAR AS forecast_year,
           date_trunc('second', max(snap_timestamp + INTERVAL 1 YEAR)) AS target
    FROM readings GROUP BY name
) t JOIN usage_lines l ON t.name IS NOT DISTINCT FROM l.name
