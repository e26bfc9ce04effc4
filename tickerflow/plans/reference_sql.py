"""SQL statements of what the queries return, for checking them with DuckDB.

Each ``.sql`` file beside the module that implements a query states that
query's result over the landed tables, registered as views under their
names.  They are tests, not the implementation.
"""

from __future__ import annotations

import os

import tickerflow

_ROOT = os.path.dirname(tickerflow.__file__)


def reference_sql() -> dict[str, str]:
    """Query name to its SQL, for every ``.sql`` file in the package."""
    out = {}
    for folder, _dirs, files in os.walk(_ROOT):
        for name in sorted(files):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name)) as fh:
                    out[name[:-4]] = fh.read()
    return out
