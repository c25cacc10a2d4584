SELECT name, parent_index, f.group_number, f.file_number, incarnation, bytes,
       space AS space_allocated, type AS file_type
FROM src_alias a
LEFT JOIN src_file f ON f.group_number = a.group_number AND f.file_number = a.file_number
                    AND f.incarnation = a.file_incarnation
WHERE alias_directory <> 'Y'
