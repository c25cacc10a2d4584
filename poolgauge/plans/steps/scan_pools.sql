SELECT * FROM src_pool
