SELECT * FROM file_snapshots
WHERE file_type IN ('ARCHIVELOG', 'BACKUPSET', 'DATAFILE', 'FLASHBACK', 'TEMPFILE')
