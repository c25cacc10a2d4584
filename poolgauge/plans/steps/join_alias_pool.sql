SELECT * FROM pool_aliases
