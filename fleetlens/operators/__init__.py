"""Operators: ``DataFrame -> DataFrame`` transformations grouped by subject.

Beside them, ``sql/<query>.sql`` states in DuckDB SQL what a query returns,
over views named as the export tables. The test suite runs both and compares.
"""

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
