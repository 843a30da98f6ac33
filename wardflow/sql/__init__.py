"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is the final SELECT of one query. It reads the raw
tables by name and may use the common table expressions of
``warehouse_tables.sql`` (validated tables, dimensions and calendar),
which ``reference_sql`` puts in front of it. The statements are written
independently of the Spark code, with row_number windows instead of struct
maxima, so the two cross-check each other.
"""

from __future__ import annotations

from importlib import resources

SHARED = "warehouse_tables.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != SHARED)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one query."""
    body = _read(f"{name}.sql").strip().rstrip(";")
    return f"WITH {_read(SHARED).strip().rstrip(',')}\n{body}"
