WITH RECURSIVE
named AS (
    SELECT *, snap_id = min(snap_id) OVER (PARTITION BY name) AS is_first,
           snap_id = max(snap_id) OVER (PARTITION BY name) AS is_last,
           count(*) OVER (PARTITION BY group_number, snap_id) = 1 AS is_alone,
           dense_rank() OVER (PARTITION BY group_number ORDER BY snap_id) AS turn
    FROM readings WHERE name IS NOT NULL AND snap_timestamp IS NOT NULL
),
renames AS (
    SELECT a.name, b.name AS renamed_to, b.snap_timestamp AS renamed_at
    FROM named a JOIN named b ON a.group_number = b.group_number AND b.turn = a.turn + 1
    WHERE a.is_last AND a.is_alone AND b.is_first AND b.is_alone
),
chains AS (
    SELECT DISTINCT name, name AS current_name FROM named ANTI JOIN renames USING (name)
    UNION ALL
    SELECT renames.name, current_name FROM chains JOIN renames ON renamed_to = chains.name
),
series AS (
    SELECT current_name, count(*) AS series_readings,
           CASE WHEN count(DISTINCT epoch_second) FILTER (used IS NOT NULL) > 1
                THEN regr_avgy(used, epoch_second) + regr_slope(used, epoch_second) * (
                    epoch(date_trunc('second', max(snap_timestamp + INTERVAL 1 YEAR)))
                    - regr_avgx(used, epoch_second))
           END AS forecasted_space
    FROM named JOIN chains USING (name) GROUP BY current_name
)
SELECT name, renamed_to, renamed_at, current_name, series_readings, forecasted_space
FROM chains LEFT JOIN renames USING (name) JOIN series USING (current_name)
