"""Reference SQL implementations of plans, used as an independent check on the Spark code.

Each plan's query is in an adjacent `.sql` file of the same name, in DuckDB's dialect. Queries
favour obvious correctness over performance. They can reference input tables and other queries
by name, and may call `percent(part, whole)` on two column names.
"""

import re
from pathlib import Path

from parcelscope.plans import Plan

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def _build_standalone_sql(name: str) -> str:
    sql = re.sub(
        r"\bpercent\(([\w.]+), ([\w.]+)\)",
        r"((20000 * \1 + \2) // nullif(2 * \2, 0) / 100)",
        _SQL_FILES[name].read_text("utf-8"),
    )
    dependencies = sorted(_SQL_FILES.keys() & re.findall(r"\b(?:FROM|JOIN) (\w+)", sql))
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{_build_standalone_sql(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def sql_statement(plan: Plan) -> str | None:
    """Return a self-contained SQL query for the plan, or None if it has no SQL equivalent."""
    return _build_standalone_sql(plan.__name__) if plan.__name__ in _SQL_FILES else None
