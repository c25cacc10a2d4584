SELECT *, parent_index % 16777216 = 0 AS is_top, alias_directory <> 'Y' AS is_file_name
FROM src_alias
