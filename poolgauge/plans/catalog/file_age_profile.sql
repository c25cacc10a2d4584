WITH files AS (
    SELECT DISTINCT ON (group_number, file_number, incarnation) *,
           DATE '2024-03-15' - CAST(creation_date AS DATE) AS age
    FROM src_file ORDER BY creation_date, type, space, bytes
)
SELECT group_number, files.type AS file_type,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 7 THEN 'week' WHEN age < 30 THEN 'month'
            WHEN age < 365 THEN 'year' ELSE 'older' END AS age_band,
       name AS pool_name, count(*) AS files,
       CAST(coalesce(sum(space), 0) AS BIGINT) AS space_allocated,
       CAST(coalesce(sum(space - bytes), 0) AS BIGINT) AS overhead_bytes
FROM files LEFT JOIN src_pool USING (group_number) GROUP BY ALL
