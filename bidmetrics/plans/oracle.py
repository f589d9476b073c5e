"""Reference SQL for DuckDB stating what a query returns, used to test the Spark jobs.

Each query with such a statement has a file ``sql/<query name>.sql`` beside this module. The SQL
reads the tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files("bidmetrics.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries with reference SQL."""
    folder = resources.files("bidmetrics.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
