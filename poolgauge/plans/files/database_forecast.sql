WITH sums AS (
    SELECT coalesce(db_name, 'Unknown') AS db_name, snap_day, snap_day - DATE '1970-01-01' AS x,
           coalesce(sum(space_allocated), 0) AS y
    FROM least_growth_rows GROUP BY ALL
),
fits AS (
    SELECT db_name, count(*) AS days_seen, max(snap_day) AS latest, regr_slope(y, x) AS slope,
           avg(x) AS mean_x, avg(y) AS mean_y
    FROM sums GROUP BY db_name HAVING count(*) > 1
)
SELECT db_name, months, days_seen,
       CASE WHEN latest = last_day(latest) THEN last_day(latest + to_months(months))
            ELSE CAST(latest + to_months(months) AS DATE) END AS forecast_day,
       mean_y + slope * (forecast_day - DATE '1970-01-01' - mean_x) AS forecast_bytes
FROM fits, horizons
