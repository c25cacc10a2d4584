WITH names AS (
    SELECT group_number, file_number, file_incarnation AS incarnation, count(*) AS row_count
    FROM src_alias
    WHERE alias_directory <> 'Y' AND group_number IS NOT NULL AND file_number IS NOT NULL
      AND file_incarnation IS NOT NULL
    GROUP BY ALL
)
SELECT group_number, file_number, incarnation, 'unnamed' AS problem, count(*) AS row_count,
       max(space) AS space_allocated
FROM src_file ANTI JOIN names USING (group_number, file_number, incarnation) GROUP BY ALL
UNION ALL
SELECT group_number, file_number, incarnation,
       CASE WHEN EXISTS (
           SELECT 1 FROM src_file f
           WHERE f.group_number = names.group_number AND f.file_number = names.file_number
       ) THEN 'reused' ELSE 'stale' END,
       row_count, NULL
FROM names ANTI JOIN src_file USING (group_number, file_number, incarnation)
