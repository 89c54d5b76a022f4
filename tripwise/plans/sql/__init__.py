"""Reference SQL for the queries whose result SQL can state exactly.

Each ``<query>.sql`` file is a DuckDB query over the input tables registered as
views under their own names (``trip_records``, ``raw_files``,
``batch_commits``, ``weather_days``).  The tests run it next to the Spark query
and compare the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
