"""DuckDB SQL equivalents of the queries, used to validate their results independently.

Each query's SQL is in ``sql/<function name>.sql`` next to its module. A first line such as
``-- uses: till_sales`` lists shared definitions in ``sources/sql``, which are prepended as
common table expressions (CTEs). The statements reference the captured tables by name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"


def get_query_sql(query: Callable) -> str | None:
    """Return a query's SQL with its shared CTEs included, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _parse_definitions(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _parse_definitions(statement: str) -> dict[str, str]:
    ctes = {}
    uses_match = re.match(r"-- uses: (.*)", statement)
    for name in uses_match[1].split(", ") if uses_match else []:
        cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= _parse_definitions(cte_sql) | {name: cte_sql}
    return ctes
