"""End-to-end jobs. Each public function takes ``(spark, data_dir)`` where
``data_dir`` holds the tables as ``<name>.parquet``, plus optional parameters,
and returns the job's result as a DataFrame. Jobs that store results write
below the session's checkpoint folder (see ``wxframe.session``)."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect) stating what job ``name`` returns over the
    same tables, used by the tests to check the Spark plans."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
