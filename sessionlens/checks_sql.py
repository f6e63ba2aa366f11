"""DuckDB SQL that restates results of the jobs, used to test them.

Each ``<name>.sql`` file beside the analysis code is a complete query over
the captured tables registered as views under their table names.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_all() -> dict[str, str]:
    """Every restating query, by job name, with the shared table prelude."""
    if not os.path.isdir(_SQL_DIR):
        return {}
    prelude_path = os.path.join(_SQL_DIR, "_tables.sql")
    prelude = open(prelude_path).read() if os.path.exists(prelude_path) else ""
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql") and not name.startswith("_"):
            body = open(os.path.join(_SQL_DIR, name)).read()
            out[name[:-4]] = (prelude + "\n" + body) if prelude else body
    return out
