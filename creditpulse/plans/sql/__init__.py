"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes one job's result over the source tables registered as
views under their own names; the test suite runs it next to the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
