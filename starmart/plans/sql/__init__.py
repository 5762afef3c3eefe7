"""Reference SQL for the jobs, as tests of the Spark plans.

Each ``NAME.sql`` file is the result of job NAME written in plain SQL over
the source tables (registered as views under their own names). Files that
read the warehouse start from the table definitions in
``warehouse_ctes.sql``, which builds all eight warehouse tables with the
default load date and calendar. The SQL is written independently of the
Spark plans (global windows, subqueries) and is meant for small test data.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "-- uses: warehouse"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse_ctes.sql")


def reference_sql(name: str) -> str:
    """Complete SQL text of job ``name`` (warehouse definitions prepended when it needs them)."""
    body = _read(name)
    if not body.lstrip().startswith(_PREFIX):
        return body
    rest = body.lstrip().split("\n", 1)[1].lstrip()
    ctes = "WITH " + _read("warehouse_ctes")
    if rest.upper().startswith("WITH "):
        return ctes + ",\n" + rest[5:]
    return ctes + "\n" + rest
