WITH states AS (
    SELECT snap_id, coalesce(db_name, 'Unknown') AS db_name, coalesce(sum(space_allocated), 0) AS size
    FROM least_file_rows GROUP BY ALL
),
held AS (
    SELECT snap_id, unnest(range(snap_day, coalesce(next_day, snap_day + 1), INTERVAL 1 DAY)) AS held_on
    FROM file_days
)
SELECT db_name, CAST(date_trunc('month', held_on) AS DATE) AS month_start,
       CAST(count(*) AS INTEGER) AS days_held, CAST(sum(size) AS DECIMAL(38, 0)) AS byte_days,
       CAST(max(size) AS BIGINT) AS peak_bytes
FROM states JOIN held USING (snap_id) GROUP BY ALL
