WITH RECURSIVE reached (node) AS (
    SELECT reference_index FROM src_alias WHERE parent_index % 16777216 = 0
    UNION
    SELECT reference_index FROM src_alias JOIN reached ON parent_index = node
),
lost AS (
    SELECT * FROM src_alias ANTI JOIN reached ON parent_index = node
    WHERE parent_index % 16777216 IS DISTINCT FROM 0
),
ancestors (node, ancestor) AS (
    SELECT parent_index, parent_index FROM lost
    UNION
    SELECT node, parent_index FROM ancestors JOIN lost ON reference_index = ancestor
)
SELECT group_number, name, parent_index, reference_index, alias_directory,
       CASE WHEN NOT EXISTS (SELECT 1 FROM src_alias p WHERE p.reference_index = lost.parent_index)
            THEN 'no_parent'
            WHEN EXISTS (
                SELECT 1 FROM ancestors WHERE node = parent_index AND ancestor = reference_index
            ) THEN 'in_loop'
            ELSE 'cut_off' END AS cause
FROM lost
