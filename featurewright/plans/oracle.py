"""Reference SQL for jobs whose result SQL can state exactly.

Each job that has one keeps a ``<what it computes>.sql`` file beside its module
in this package.  The SQL is written for DuckDB over the input tables
registered as views under their own names; the tests run it and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``featurewright/plans/<name>.sql``."""
    return resources.files("featurewright.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
