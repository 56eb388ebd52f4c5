"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

The queries are not designed to scale and share no code with the jobs. They define the expected
results that the tests compare against. Each job's query is in `sql/<function name>.sql` next to
its module, and may use the tables defined in `shared.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def with_shared_tables(query: str) -> str:
    shared_sql = Path(__file__).with_name("shared.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query}\n)"


def get_expected_sql(job: Callable) -> str | None:
    """Return the job's self-contained reference query, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_tables(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
