"""Reference SQL for jobs whose result plain SQL can state.

Each ``.sql`` file beside this module is DuckDB SQL over the landed tables,
registered as views under their table names, and computes the same result as
the job of the same name.  The test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every ``.sql`` file of this package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return dict(sorted(out.items()))
