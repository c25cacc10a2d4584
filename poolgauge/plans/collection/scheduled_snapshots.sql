SELECT snap_id, TIMESTAMP '2024-03-15 01:00:00' + to_hours(24 * (snap_id - 1)) AS snap_timestamp,
       src_pool.*
FROM src_pool, generate_series(1, 3) runs (snap_id)
