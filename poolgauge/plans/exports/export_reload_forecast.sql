WITH loaded AS (
    SELECT nullif(name, '') AS name, date_trunc('second', snap_timestamp) AS t,
           total_mb - usable_file_mb AS used
    FROM pool_snapshots JOIN daily_runs USING (snap_id)
)
SELECT name, count(*) AS loaded_rows, max(t) + INTERVAL 1 YEAR AS forecast_year,
       CASE WHEN count(DISTINCT t) FILTER (used IS NOT NULL) > 1
            THEN regr_avgy(used, epoch(t)) + regr_slope(used, epoch(t))
                 * (epoch(max(t + INTERVAL 1 YEAR)) - regr_avgx(used, epoch(t)))
       END AS forecasted_space
FROM loaded GROUP BY name
