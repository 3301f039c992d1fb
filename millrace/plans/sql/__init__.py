"""Expected-result SQL (DuckDB dialect): what each query returns, stated in SQL.

Each file is named for the query it checks and reads the tables as views
under their own names. Tests run these next to the Spark jobs and compare.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The expected-result SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expected_names() -> list[str]:
    """Names of all queries that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
