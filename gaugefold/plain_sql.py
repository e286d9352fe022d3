"""Reference implementations of the ``(spark, data_dir)`` functions in plain DuckDB SQL.

Each statement defines a job's expected result without regard for scale, and tests compare the two.
It is stored next to its function as ``<function name>.sql``. It may use the CTEs in ``terms.sql``,
and include another file as a subquery by writing its package-relative path in double braces.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _read(path: Path) -> str:
    return re.sub(
        r"\{\{(.+?)\}\}",
        lambda match: f"({_read(_PACKAGE_DIR / match[1])})",
        path.read_text(),
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to ``statement``."""
    return f"{_read(_PACKAGE_DIR / 'terms.sql')}SELECT * FROM (\n{statement})"


def get_plain_sql(query: Callable) -> str | None:
    """Return the reference SQL over the input tables, or None for approximate or ML results."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_ctes(_read(sql_path)) if sql_path.exists() else None
