"""DuckDB statements that state what some queries return, used as tests.

Each ``<query>.sql`` runs over the stored tables registered as views under
their table names, with the query's default parameters.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def statements() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as handle:
                out[name[:-4]] = handle.read()
    return out
