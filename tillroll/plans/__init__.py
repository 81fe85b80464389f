"""Ready-made jobs over a folder of stored tables.

Each job takes a session and the folder holding the snapshot and warehouse
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
publish data write under a lake folder (argument, ``spark.tillroll.lake.dir`` or
the checkpoint folder) and return what they wrote, read back.
"""

from __future__ import annotations

import os
import re

DEFAULT_RUN_TS = "2025-01-02 06:00:00"

_INCLUDE = re.compile(r"@include\((\w+)\)")


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns, for cross-checking.

    ``@include(other)`` inside a file stands for ``(<SQL of other>)``, so a
    statement can build on another job's result without repeating it.
    """
    with open(os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql")) as fh:
        text = fh.read()
    return _INCLUDE.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)", text)
