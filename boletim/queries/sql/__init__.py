"""DuckDB statements that say in plain SQL what the queries return. Tests compare the two.

A statement lies in a ``sql`` folder beside its query's module and bears the function's name. It
reads the input tables as views, and may use the common table expressions of ``common.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def statement_for(query: Callable) -> str | None:
    """The complete statement for a query function; ``None`` if SQL cannot state its result."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    common = (Path(__file__).parent / "common.sql").read_text(encoding="utf-8")
    return f"{common}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')}\n)"
