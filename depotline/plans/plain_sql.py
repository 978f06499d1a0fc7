"""Reference SQL implementations of the queries.

Most queries have a sibling ``.sql`` file of the same name that computes the same rows in DuckDB,
written for simplicity rather than scale. The tests compare the two results.
"""

import inspect
from pathlib import Path

from depotline.plans.views import Query


def get_duckdb_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for ``query`` with its default parameters, or None if it has none."""
    sql_path = Path(inspect.getfile(inspect.getmodule(query))).with_name(
        f"{query.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
