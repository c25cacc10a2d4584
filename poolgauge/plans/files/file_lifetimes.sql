SELECT * EXCLUDE (peak_bytes),
       (SELECT min(snap_day) FROM file_days WHERE snap_day > last_day) AS gone_day, peak_bytes
FROM (
    SELECT group_number, file_number, incarnation, min(snap_day) AS first_day,
           max(snap_day) AS last_day, count(*) AS days_seen, max(size) AS peak_bytes
    FROM file_sizes JOIN file_days USING (snap_id) GROUP BY ALL
)
