-- Views that the queries' SQL may use.
WITH RECURSIVE
horizons (months) AS (VALUES (3), (6), (12)),

readings AS (
    SELECT *, total_mb - usable_file_mb AS used,
           CAST(epoch(date_trunc('second', snap_timestamp)) AS BIGINT) AS epoch_second
    FROM pool_snapshots JOIN snapshots USING (snap_id)
),

-- A line is null without two distinct seconds.
usage_lines AS (
    SELECT name, regr_count(used, epoch_second) AS points,
           regr_avgx(used, epoch_second) AS mean_x, regr_avgy(used, epoch_second) AS mean_y,
           CASE WHEN count(DISTINCT epoch_second) FILTER (used IS NOT NULL) > 1
                THEN regr_slope(used, epoch_second) END AS slope
    FROM readings GROUP BY name
),

horizon_times AS (
    SELECT name, months,
           max(CASE WHEN CAST(t AS DATE) = last_day(t)
                    THEN t + INTERVAL 1 DAY + to_months(months) - INTERVAL 1 DAY
                    ELSE t + to_months(months) END) AS forecast_timestamp
    FROM (SELECT name, date_trunc('second', snap_timestamp) AS t FROM readings), horizons
    GROUP BY name, months
),

projections AS (
    SELECT h.*, mean_y + slope * (epoch(forecast_timestamp) - mean_x) AS forecasted_space
    FROM horizon_times h JOIN usage_lines l ON h.name IS NOT DISTINCT FROM l.name
),

timeline AS (
    SELECT name, snap_timestamp, used AS space_used FROM readings
    UNION ALL
    SELECT name, forecast_timestamp, TRY_CAST(trunc(round(forecasted_space, 6)) AS BIGINT)
    FROM projections
),

endpoint_pairs AS (
    SELECT name, a.snap_id AS first_snap_id, z.snap_id AS last_snap_id,
           a.used AS first_used, z.used AS last_used, z.used - a.used AS growth_mb,
           CAST(z.snap_timestamp AS DATE) - CAST(a.snap_timestamp AS DATE) AS days_measured,
           CAST(z.snap_timestamp AS DATE) AS last_day, z.total_mb, z.usable_file_mb
    FROM readings a JOIN readings z USING (name)
    WHERE a.snap_timestamp = (SELECT min(snap_timestamp) FROM readings)
      AND z.snap_timestamp = (SELECT max(snap_timestamp) FROM readings)
),

fill_dates AS (
    SELECT DISTINCT name, rate_offset, total_mb AS max_total_mb,
           CASE WHEN days_left BETWEEN DATE '0001-01-01' - last_day AND DATE '9999-12-31' - last_day
                THEN last_day + CAST(days_left AS INTEGER) END AS filled_date
    FROM (
        SELECT *, nullif(growth_mb / nullif(days_measured, 0) + rate_offset, 0) AS rate,
               floor(round(usable_file_mb / rate * 86400) / 86400) AS days_left
        FROM endpoint_pairs, (VALUES (1), (0)) offsets (rate_offset)
    )
),

daily_runs AS (
    SELECT snap_id, snap_timestamp, CAST(snap_timestamp AS DATE) AS snap_day,
           strftime(snap_timestamp, '%Y-%m-%d %H:%M:%S') AS snaptime
    FROM snapshots
    WHERE snap_id IN (SELECT max(snap_id) FROM snapshots GROUP BY CAST(snap_timestamp AS DATE))
),

daily_readings AS (
    SELECT *, total_mb - usable_file_mb AS used, snap_day - DATE '1970-01-01' AS day_number
    FROM pool_snapshots JOIN daily_runs USING (snap_id)
    WHERE name IS NOT NULL AND snap_day IS NOT NULL AND used IS NOT NULL
),

daily_pool_rows AS (
    SELECT *, NOT coalesce(
        regexp_matches(name, '[,\r\n]') OR regexp_matches(
            concat_ws(' ', total_mb, free_mb, required_mirror_free_mb, usable_file_mb), '[0-9]{19}'),
        false) AS loadable
    FROM pool_snapshots JOIN daily_runs USING (snap_id)
),

file_rows AS (
    SELECT *, file_type IN ('ARCHIVELOG', 'BACKUPSET', 'DATAFILE', 'FLASHBACK', 'TEMPFILE') AS grows
    FROM file_snapshots
    WHERE group_number IS NOT NULL AND file_number IS NOT NULL AND incarnation IS NOT NULL
),

file_sizes AS (
    SELECT snap_id, group_number, file_number, incarnation,
           coalesce(max(space_allocated), 0) AS size, min(full_path) AS least_path
    FROM file_rows GROUP BY ALL
),

least_file_rows AS (
    SELECT DISTINCT ON (snap_id, group_number, file_number, incarnation) * FROM file_rows
    ORDER BY full_path, db_name, file_type, space_allocated, bytes
),

least_growth_rows AS (
    SELECT DISTINCT ON (snap_id, group_number, file_number, incarnation) *
    FROM file_rows JOIN daily_runs USING (snap_id)
    WHERE grows AND snap_day IS NOT NULL
    ORDER BY full_path, db_name, file_type, space_allocated, bytes
),

file_runs AS (
    SELECT snap_id FROM snapshots INTERSECT SELECT snap_id FROM file_snapshots
),

file_days AS (
    SELECT snap_id, snap_day, lag(snap_day) OVER (ORDER BY snap_day) AS previous_day,
           lead(snap_day) OVER (ORDER BY snap_day) AS next_day
    FROM daily_runs JOIN file_runs USING (snap_id) WHERE snap_day IS NOT NULL
),

pool_aliases AS (
    SELECT a.*, p.name AS pool_name FROM src_alias a JOIN src_pool p USING (group_number)
),

pool_walks AS (
    SELECT *, [coalesce(name, '')] AS levels FROM pool_aliases WHERE parent_index % 16777216 = 0
    UNION ALL
    SELECT child.*, list_append(up.levels, coalesce(child.name, ''))
    FROM pool_walks up JOIN pool_aliases child ON child.parent_index = up.reference_index
    WHERE len(up.levels) < 32
),

live_files AS (
    SELECT f.*, w.system_created, w.pool_name, w.levels,
           '+' || w.pool_name || '/' || array_to_string(w.levels, '/') AS full_path,
           string_split(full_path, '/') AS pieces,
           CASE WHEN len(pieces) > 2 THEN lower(nullif(pieces[2], '')) END AS db_name
    FROM pool_walks w
    LEFT JOIN src_file f ON f.group_number = w.group_number AND f.file_number = w.file_number
                        AND f.incarnation = w.file_incarnation
    WHERE w.alias_directory <> 'Y'
),

judged_lines AS (
    SELECT *, rtrim(line_text, ' ' || chr(13)) AS stripped, string_split(stripped, ',') AS fields,
           CASE WHEN len(fields) <> 6 THEN 'field_count'
                WHEN fields[2] <> '' AND (
                    NOT regexp_matches(fields[2], '^[0-9]{4}-') OR fields[2] LIKE '0000%'
                    OR fields[2] IS DISTINCT FROM
                       strftime(TRY_CAST(fields[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                ) THEN 'bad_time'
                WHEN NOT list_bool_and([regexp_full_match(f, '(-?[0-9]{1,18})?') FOR f IN fields[3:]])
                THEN 'bad_number' END AS reason
    FROM report_lines WHERE line_text IS NOT NULL
),

valid_lines AS (
    SELECT report_id, line_no, nullif(fields[1], '') AS name,
           TRY_CAST(fields[2] AS TIMESTAMP) AS snap_timestamp,
           TRY_CAST(fields[3] AS BIGINT) AS total_mb, TRY_CAST(fields[4] AS BIGINT) AS free_mb,
           TRY_CAST(fields[5] AS BIGINT) AS required_mirror_free_mb,
           TRY_CAST(fields[6] AS BIGINT) AS usable_file_mb
    FROM judged_lines WHERE reason IS NULL
)
