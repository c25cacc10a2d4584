SELECT name, count(*) AS readings, min(snap_timestamp) AS first_read_at,
       max(snap_timestamp) AS last_read_at,
       CASE WHEN name IS NULL THEN 'unnamed'
            WHEN count(snap_timestamp) = 0 THEN 'no_time'
            WHEN last_read_at < (SELECT max(snap_timestamp) FROM readings) THEN 'missing_at_end'
            ELSE 'started_late' END AS reason
FROM readings ANTI JOIN endpoint_pairs USING (name)
GROUP BY name
