"""SQL statements of what some queries return, written independently of their Spark plans.

Each file states one result over the landed tables registered as views
under their own names, so a second SQL engine can check the Spark query.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of `<name>.sql` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
