"""Reference SQL for published queries, used to check them.

Each ``<query>.sql`` file states, in portable SQL over the input tables
registered as views under their own names, what the query of that name
returns. Files that read from ``bronze``, ``periods`` or ``silver`` get the shared
prelude ``_silver_rows.sql`` put in front of them.
"""

from __future__ import annotations

import re
from importlib import resources

_PRELUDE = "_silver_rows.sql"
_USES_PRELUDE = re.compile(r"\b(FROM|JOIN)\s+(bronze|periods|silver)\b", re.IGNORECASE)


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql(name: str) -> str:
    """The full reference SQL of query ``name``."""
    body = _read(f"{name}.sql").strip()
    if body.startswith(",") or _USES_PRELUDE.search(body):
        return _read(_PRELUDE).rstrip() + "\n" + body
    return body
