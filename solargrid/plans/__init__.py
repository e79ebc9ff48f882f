"""Jobs that read stored tables, run operators and return or write results.

Each public function takes ``(spark, tables_dir)``: the folder holding the
input tables as ``<name>.parquet``. Jobs that write results put them in a
fresh folder below the session's shared checkpoint folder.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL that states what a job returns, keyed by job name.

    Each ``sql/<job>.sql`` reads the input tables as views named after them
    and is used by the tests to check the Spark job end to end.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
