"""Reference SQL (DuckDB dialect) stating what each standard query returns.

Each ``sql/<query>.sql`` file is written as plain set algebra over the input
tables, registered as views under their own names, independent of the Spark
plans; the tests compare every query with its file.  ``{name}`` stands for the
SQL of another file.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every query that has a reference file."""
    folder = resources.files("dormancy.plans").joinpath("sql")
    texts = {e.name[: -len(".sql")]: e.read_text(encoding="utf-8") for e in folder.iterdir() if e.name.endswith(".sql")}

    def whole(name: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda other: whole(other[1]), texts[name])

    return {name: whole(name) for name in sorted(texts)}
