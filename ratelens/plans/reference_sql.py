"""Reference SQL for DuckDB, one ``<query>.sql`` file per query beside the plan code.

Each statement reads the tables as views under their own names and states what
its query returns, so tests can compare the Spark job with an independent
engine. Doubles that are missing are NULL or NaN; the SQL maps NaN to NULL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every ``.sql`` file shipped with the plans."""
    out = {}
    for entry in resources.files("ratelens.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
