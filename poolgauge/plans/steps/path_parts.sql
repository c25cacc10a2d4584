SELECT full_path, CASE WHEN len(pieces) > 1 THEN nullif(pieces[1][2:], '') END AS pool_name,
       CASE WHEN len(pieces) > 2 THEN lower(nullif(pieces[2], '')) END AS db_name,
       coalesce(db_name, 'Unknown') AS reported_db_name,
       regexp_replace(full_path, '^[+]', '') AS exported_path
FROM (SELECT DISTINCT full_path, string_split(full_path, '/') AS pieces FROM file_snapshots)
