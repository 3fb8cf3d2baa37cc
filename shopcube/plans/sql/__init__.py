"""Reference SQL for the reports, one file per query.

Each file states, in DuckDB's dialect over views named after the input
tables, what the query of the same name returns.  The test suite runs both
and compares the rows.

Files whose name starts with ``_`` are shared parts: ``{{warehouse}}`` in
a query file stands for the common table expressions of ``_warehouse.sql``,
which replay the warehouse log call by call with a recursive query.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expand(text: str) -> str:
    """Insert the shared parts a query text refers to."""
    if "{{warehouse}}" in text:
        text = text.replace("{{warehouse}}", _read("_warehouse"))
    return text


def load(name: str) -> str:
    return expand(_read(name))


def names() -> list[str]:
    return sorted(
        entry.name[:-4] for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    )
