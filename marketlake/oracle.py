"""Reference SQL (DuckDB dialect) for the queries, as a second opinion in tests.

Each ``sql/<query>.sql`` file states one query's result over the raw tables,
registered as views under their own names. The files build on shared CTEs:
``conformed_tables.sql`` (every conform rule), ``fact_tables.sql`` (the item
fact) and, where used, ``check_history.sql``. ``reference_sql(name)`` returns
the complete statement.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("conformed_tables", "fact_tables")


def _text(name: str) -> str:
    return resources.files("marketlake").joinpath("sql", f"{name}.sql").read_text()


def query_names() -> list[str]:
    shared = set(_SHARED) | {"check_history"}
    files = resources.files("marketlake").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] not in shared)


def reference_sql(name: str) -> str:
    body = _text(name)
    parts = [_text(s) for s in _SHARED]
    if "history_rows" in body:
        parts.append(_text("check_history"))
    return "\n".join(parts + [body])


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in query_names()}
