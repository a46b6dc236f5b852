"""Load the DuckDB reference SQL that defines a query's expected result independently of Spark."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_equivalent_sql(query: Callable) -> str | None:
    """Load the SQL file named after ``query`` from its module's directory, or return None if absent.

    Each ``{{name}}`` placeholder expands to the subquery or expression in ``shared/name.sql``.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(sql_path) if sql_path.exists() else None


def _expand_includes(sql_path: Path) -> str:
    sql = sql_path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{_expand_includes(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        sql,
    )
