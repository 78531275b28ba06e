"""Reference implementations of the named queries in DuckDB SQL, used as readable definitions and test oracles.

Each statement is in the ``sql`` directory next to its query's code and is written for clarity, not for scale. It
may use the lake's tables and the common table expressions (CTEs) in ``plans/sql/definitions.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement(package: str, name: str) -> str:
    """Return the self-contained SQL statement for a package's query, such as ``("reports", "gmv_current")``."""
    return prepend_shared_definitions(_read_sql(package, name))


def list_sql_queries(package: str) -> list[str]:
    """Return the names of the package's queries that have a SQL statement."""
    sql_dir = files(f"tillroll.{package}") / "sql"
    return (
        sorted(path.name.removesuffix(".sql") for path in sql_dir.iterdir())
        if sql_dir.is_dir()
        else []
    )


def prepend_shared_definitions(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    required_ctes: list[str] = []
    for cte in reversed(_read_sql("plans", "definitions").strip().split(",\n\n")):
        cte_name = re.search(r"^(\w+) AS \(", cte, re.MULTILINE).group(1)
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in [query, *required_ctes]):
            required_ctes.insert(0, cte)
    cte_sql = ",\n".join(required_ctes)
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if required_ctes else query


def _read_sql(package: str, name: str) -> str:
    return (files(f"tillroll.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
