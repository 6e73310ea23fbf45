"""Reference SQL (DuckDB dialect) stating what a named query returns.

Each ``<query>.sql`` file sits in the ``sql`` folder beside the code of its
query (``churnkit/operators/sql``, ``churnkit/sources/sql`` or
``churnkit/plans/sql``).  The
statements read the stored tables registered as views under their own
names; the test suite runs them in DuckDB and compares the results with
the Spark queries.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("churnkit.operators.sql", "churnkit.sources.sql", "churnkit.plans.sql")


def reference_sql(name: str) -> str:
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    names = []
    for package in PACKAGES:
        names += [p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
