SELECT concat(
    if(regexp_matches(name, '[,"\r\n]'), '"' || replace(name, '"', '""') || '"', name), ',',
    strftime(snap_timestamp, '%Y-%m-%d %H:%M:%S'), ',',
    if(regexp_matches(type, '[,"\r\n]'), '"' || replace(type, '"', '""') || '"', type), ',',
    total_mb, ',', used, ',', usable_file_mb
) AS line
FROM readings
