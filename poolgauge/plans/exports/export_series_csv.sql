SELECT concat(name, ',', strftime(snap_timestamp, '%Y-%m-%d %H:%M:%S'), ',', used) AS line
FROM readings WHERE name = 'DATA'
