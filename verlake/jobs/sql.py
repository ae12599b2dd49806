"""DuckDB SQL that states what each job returns.

Each ``<query>.sql`` file beside the job modules computes the job's expected
result over the stored tables, registered as views under their names.  The
statements are written independently of the Spark code (closed forms with
window functions where the jobs use merges) and serve as its tests.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    """The DuckDB statement of one job."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def load_all() -> dict[str, str]:
    """Every job's DuckDB statement, by job name."""
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            out[f[:-4]] = load(f[:-4])
    return out
