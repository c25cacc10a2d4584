SELECT concat(
    if(NOT loadable AND regexp_matches(name, '[,"\r\n]'), '"' || replace(name, '"', '""') || '"', name),
    ',', snaptime, ',', total_mb, ',', free_mb, ',', required_mirror_free_mb, ',', usable_file_mb
) AS line
FROM daily_pool_rows
