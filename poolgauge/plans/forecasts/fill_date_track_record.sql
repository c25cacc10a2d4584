WITH measured AS (
    SELECT name, snap_day, snap_day - first(snap_day) OVER so_far AS days,
           (used - first(used) OVER so_far) / nullif(days, 0) AS rate,
           floor(round(usable_file_mb / nullif(rate + 1, 0) * 86400) / 86400) AS days_left,
           min(snap_day) FILTER (usable_file_mb <= 0) OVER from_then AS actual_full_day
    FROM daily_readings WHERE total_mb > 0
    WINDOW so_far AS (PARTITION BY name ORDER BY snap_day),
           from_then AS (PARTITION BY name ORDER BY snap_day DESC)
),
predicted AS (
    SELECT *, CASE WHEN days_left BETWEEN DATE '0001-01-01' - snap_day AND DATE '9999-12-31' - snap_day
                   THEN snap_day + CAST(days_left AS INTEGER) END AS filled_date
    FROM measured WHERE days > 0
)
SELECT name, snap_day, filled_date,
       CAST(filled_date - lag(filled_date) OVER (PARTITION BY name ORDER BY snap_day) AS INTEGER)
           AS moved_days,
       actual_full_day, CAST(filled_date - actual_full_day AS INTEGER) AS error_days
FROM predicted
