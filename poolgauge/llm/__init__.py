"""Text corpus preparation for language model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`; some also use
`lang` and `source`. Any value may be null, and rows and ids may be duplicated; each operator's
docstring describes how it handles these cases. Other columns are never read. An operator that adds
columns passes the remaining ones through and overwrites any that share a name with its outputs.

Nothing else in the library depends on this package.
"""
