SELECT nullif(pieces[1][2:], '') AS dg_name, db_name, group_number, file_number, incarnation,
       full_path, block_size, bytes, space AS space_allocated, system_created, type AS file_type,
       strftime(creation_date, '%Y-%m-%d %H:%M:%S') AS creation_date
FROM live_files
