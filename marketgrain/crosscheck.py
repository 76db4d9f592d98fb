"""DuckDB reference SQL for validating query results against a second engine.

Each package stores its statements in its ``sql`` folder. They run against views named after the source files and may
use the CTEs in ``model/sql/shared_relations.sql``. They are written for readability rather than performance.
"""

from __future__ import annotations

import re
from importlib.resources import files

# A placeholder such as ``{reports/monthly_sales}`` expands to the referenced statement as a subquery.
_INCLUDE = re.compile(r"\{(\w+)/(\w+)\}")


def load_expected_sql(package: str, name: str) -> str:
    """Load a package's reference query, such as ``("reports", "monthly_sales")``, as a self-contained statement."""
    return f"WITH\n{_expand_sql_includes('model', 'shared_relations')}\nSELECT * FROM (\n{_expand_sql_includes(package, name)})"


def _expand_sql_includes(package: str, name: str) -> str:
    sql = (files(f"{__package__}.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE.sub(
        lambda match: f"(\n{_expand_sql_includes(*match.groups())})", sql
    )
