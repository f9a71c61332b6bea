"""Load the reference SQL statements used to cross-check job results with DuckDB.

Each package keeps its statements in a ``sql`` directory, one file per result. A statement reads
the input tables by name and may include another statement with ``${name}``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: load_statement(match[1]), sql)
