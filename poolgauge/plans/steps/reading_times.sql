SELECT name, snap_id, CAST(snap_timestamp AS DATE) AS snap_day,
       strftime(snap_timestamp, '%Y-%m-%d %H:%M:%S') AS snaptime, epoch_second,
       epoch_second AS local_day_epoch,
       CASE WHEN snap_day = last_day(snap_day)
            THEN snap_timestamp + INTERVAL 1 DAY + INTERVAL 12 MONTH - INTERVAL 1 DAY
            ELSE snap_timestamp + INTERVAL 12 MONTH END AS twelve_months_later,
       snap_timestamp + INTERVAL 1 YEAR AS one_year_later
FROM readings
