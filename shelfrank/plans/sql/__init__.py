"""Reference SQL of the report queries, one file per query.

Each file states in plain SQL (DuckDB dialect) what a query returns over
views named after the crawl tables. They document the queries and serve as
independent checks of the Spark plans. ``:name`` in a file stands for the
common table expressions of ``_name.sql``, which several queries share.
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """Text of the reference SQL of query ``name``."""
    return re.sub(r"(?<=[ \n]):([a-z]+)\b", lambda m: _text(f"_{m[1]}").rstrip(), _text(name))


def names() -> list[str]:
    """Names of all queries that have reference SQL here."""
    files = (p.name for p in resources.files(__package__).iterdir())
    return sorted(name[:-4] for name in files if name.endswith(".sql") and not name.startswith("_"))
