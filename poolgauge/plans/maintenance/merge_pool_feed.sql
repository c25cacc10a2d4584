WITH winners AS (
    SELECT DISTINCT ON (snap_id, group_number) * EXCLUDE (feed_id, arrived_at, snap_timestamp)
    FROM pool_feed
    WHERE snap_id IS NOT NULL AND snap_timestamp IS NOT NULL AND group_number IS NOT NULL
    ORDER BY arrived_at DESC, feed_id DESC
)
SELECT *, 'replaced' AS outcome FROM winners SEMI JOIN pool_snapshots USING (snap_id, group_number)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM winners ANTI JOIN pool_snapshots USING (snap_id, group_number)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM pool_snapshots ANTI JOIN winners USING (snap_id, group_number)
