"""Reference SQL for DuckDB that states independently what several jobs return.

Each ``sql/<name>.sql`` file holds the final SELECT of one job; most build on the
shared ``validated_events.sql`` WITH list (ingest rules and the merged conversation
table).  Tests run them in DuckDB over the same tables, registered as views under
their names, and compare the rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "validated_events"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _PREFIX)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    body = _read(name)
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return _read(_PREFIX) + "\n" + body
