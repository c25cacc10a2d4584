WITH seen AS (
    SELECT name, CAST(snap_timestamp AS DATE) AS snap_day, (SELECT max(snap_day) FROM daily_runs) AS latest
    FROM readings WHERE name IS NOT NULL AND snap_timestamp IS NOT NULL
),
expected AS (
    SELECT name, latest,
           CAST(unnest(generate_series(min(snap_day), latest, INTERVAL 1 DAY)) AS DATE) AS snap_day
    FROM seen GROUP BY name, latest
),
missed AS (
    SELECT *, snap_day - CAST(row_number() OVER (PARTITION BY name ORDER BY snap_day) AS INTEGER) AS gap
    FROM expected ANTI JOIN seen USING (name, snap_day)
)
SELECT name, min(snap_day) AS gap_start, max(snap_day) AS gap_end,
       CAST(count(*) AS INTEGER) AS missed_days, max(snap_day) = latest AS still_missing
FROM missed GROUP BY name, latest, gap
