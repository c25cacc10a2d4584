"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries are grouped by topic. Each query that can be expressed in SQL has a `<query>.sql` file next
to its topic's `queries.py`. The SQL uses the DuckDB dialect, and the tests compare both results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name."""
    topics = (topic.name for topic in pkgutil.iter_modules(__path__) if topic.ispkg)
    modules = (import_module(f"{__name__}.{topic}.queries") for topic in topics)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the SQL equivalent of `query` over the input tables, or None if there is none."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_views(select_sql: str) -> str:
    """Prepend the view definitions in `shared_views.sql` to a SELECT statement."""
    views_sql = (resources.files(__name__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}SELECT * FROM (\n{select_sql}\n)"
