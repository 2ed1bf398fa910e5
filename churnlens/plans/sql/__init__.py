"""DuckDB SQL that states what each report returns, one file per report.

The files are an independent statement of the reports, used to check them: they read the
same tables as views named after the tables and compute every rate with integer arithmetic.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of report name to its SQL text."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
