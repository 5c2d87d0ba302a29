"""Reference SQL definitions of the queries, written for DuckDB.

They favour clarity and correctness over performance. The tests check query results against them.
"""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_FOLDER.iterdir())
    return sorted(name for name in names if name != _SHARED_VIEWS_NAME)


def sql_definition(query_name: str) -> str:
    """Return a query's reference SQL as a single statement.

    The raw scraped tables must be registered as views under their own names.
    """
    return with_shared_views(_read_sql(query_name))


def with_shared_views(statement: str) -> str:
    """Prepend the typed and intermediate tables from ``sql/shared_views.sql`` to a statement."""
    return f"{_read_sql(_SHARED_VIEWS_NAME)}\nSELECT * FROM (\n{statement})"


def _read_sql(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text("utf-8")
