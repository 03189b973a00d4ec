"""Reference SQL kept beside the queries it describes.

Some queries have a second, independent statement of their result as DuckDB
SQL over the input tables (one view per table name). The files sit next to
the module that implements the query and are named after it; the test suite
runs both and compares the results.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ["plans", "operators"]


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from the package folders."""
    for folder in _FOLDERS:
        path = os.path.join(_ROOT, folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                return fh.read()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    names = []
    for folder in _FOLDERS:
        names += [f[:-4] for f in os.listdir(os.path.join(_ROOT, folder)) if f.endswith(".sql")]
    return sorted(names)
