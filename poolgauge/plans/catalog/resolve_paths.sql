WITH RECURSIVE walks AS (
    SELECT *, 1 AS depth, concat('/', name) AS path FROM src_alias WHERE parent_index % 16777216 = 0
    UNION ALL
    SELECT child.*, up.depth + 1, concat(up.path, '/', child.name)
    FROM walks up JOIN src_alias child ON child.parent_index = up.reference_index
    WHERE up.depth < 32
)
SELECT group_number, reference_index, file_number, alias_directory, depth, path FROM walks
