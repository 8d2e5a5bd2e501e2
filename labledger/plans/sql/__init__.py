"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it describes and reads the tables as
views under their own names.  The test suite runs them beside the Spark
plans and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
