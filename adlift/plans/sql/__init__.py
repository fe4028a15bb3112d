"""Reference SQL (DuckDB dialect) stating what several report queries return.

The raw extracts are expected as views named ``shoppers``, ``products``,
``campaigns`` and ``purchases``. ``star.sql`` holds common table
expressions that rebuild the star schema by the same rules as the Spark
jobs; each query file adds its own final SELECT. The tests compare the
Spark queries with these statements.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "star.sql"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    prefix = _text(_PREFIX).rstrip().rstrip(",")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == _PREFIX:
            continue
        body = entry.read_text(encoding="utf-8").strip()
        if body.upper().startswith("-- STANDALONE"):
            out[name[:-4]] = body
        else:
            out[name[:-4]] = f"{prefix}\n{body}"
    return out
