"""End-to-end jobs: per-query plans over a folder of input tables, the full mart build,
the incremental refresh and the dashboard snapshot.

``sql/`` holds, for many queries, a plain-SQL statement of the same result
over the raw tables (registered as views under their names). It is an
executable specification used to test the Spark plans, not part of them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference SQL statement."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL statement of a query."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
