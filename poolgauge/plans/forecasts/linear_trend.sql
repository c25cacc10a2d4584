SELECT name, CAST(points AS BIGINT) AS readings, slope * 86400 AS slope_mb_per_day,
       mean_y - slope * mean_x AS intercept_mb
FROM usage_lines
