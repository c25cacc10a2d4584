SELECT * RENAME (space AS space_allocated, type AS file_type) FROM src_file
