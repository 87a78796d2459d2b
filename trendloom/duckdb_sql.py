"""Load the reference SQL queries that define the expected output of jobs.

Most jobs have a ``.sql`` file next to their code that returns the same rows in DuckDB, written for
clarity rather than scale. The tests compare the two. Within a file, ``${name}`` expands to the
query in ``name.sql``, and ``${stop_words}`` to the default stop word list.
"""

import re
from functools import cache
from pathlib import Path

from trendloom.stop_words import STOP_WORDS


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def duckdb_sql(name: str) -> str:
    """Load and expand the named query, which reads views named after the source tables."""
    return expand(sql_files()[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Recursively expand every ``${...}`` placeholder in a query."""
    sql = sql.replace("${stop_words}", str(STOP_WORDS))
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{duckdb_sql(match[1])})", sql)
