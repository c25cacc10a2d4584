"""Expressions for building and parsing paths of the form `+POOL/DATABASE/FILETYPE/name`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    substr,
    substring_index,
    translate,
    when,
)

from poolgauge.functions import ColumnOrName, as_column

# Report placeholder for files in the pool root, outside any database directory.
UNKNOWN_DATABASE = "Unknown"


def full_path(pool_name: ColumnOrName, path: ColumnOrName) -> Column:
    """Prefix a path that starts with a slash with `+POOL`. Null parts are treated as empty."""
    return concat_ws("", lit("+"), pool_name, path)


def path_pool_name(path: ColumnOrName) -> Column:
    """Extract the pool name between the leading `+` and first slash; null if missing or empty."""
    return nullif(regexp_extract(path, "^[^/]([^/]*)/", 1), lit(""))


def path_db_name(path: ColumnOrName) -> Column:
    """Extract the lowercase database name (first directory); null for files in the pool root."""
    return lower(nullif(regexp_extract(path, "^[^/]*/([^/]*)/", 1), lit("")))


def default_db_name(db_name: ColumnOrName = "db_name") -> Column:
    """Replace a null database name with `UNKNOWN_DATABASE` for reporting."""
    return coalesce(db_name, lit(UNKNOWN_DATABASE))


def spreadsheet_safe_path(path: ColumnOrName) -> Column:
    """Strip one leading `+` so spreadsheets do not interpret the path as a formula."""
    path = as_column(path)
    return when(path.startswith("+"), substr(path, lit(2))).otherwise(path)


def convention_breach(path: ColumnOrName, file_type: ColumnOrName) -> Column:
    """Return the first violation of the pool/database/type/name convention, or null if none."""
    path, file_type = as_column(path), as_column(file_type)
    pool_prefix, db_prefix, type_prefix = (
        substring_index(path, "/", n) for n in (1, 2, 3)
    )
    type_dir = substring_index(type_prefix, "/", -1)
    type_mismatch = (type_dir != file_type) & (
        _ascii_upper(type_dir) != _ascii_upper(file_type)
    )
    return (
        when(~path.startswith("+") | (pool_prefix == "+"), "no_pool")
        .when((db_prefix == path) | db_prefix.endswith("/"), "no_database")
        .when(type_prefix == path, "no_type_folder")
        .when(type_mismatch, "wrong_type_folder")
    )


def _ascii_upper(text: Column) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)
