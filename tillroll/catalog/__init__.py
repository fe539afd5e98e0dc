"""Named queries over a folder of input tables.

Each function takes a session and the folder that holds the input tables
(``raw_events``, ``landing_rows``, ``fee_codes`` and ``workbook_files``, as Parquet)
and returns a DataFrame, so a query can be run by name from the command
line (``python -m tillroll QUERY TABLE_FOLDER``) or from another job.
Next to the modules, ``<query>.sql`` files state what some queries return
in plain SQL over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ..sources import read_fee_codes, read_landing_rows, read_raw_events


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def raw_events(spark: SparkSession, tables: str) -> DataFrame:
    return read_raw_events(spark, table_path(tables, "raw_events"))


def landing_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_landing_rows(spark, table_path(tables, "landing_rows"))


def workbook_files(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "workbook_files"))


def fee_codes(spark: SparkSession, tables: str) -> DataFrame:
    return read_fee_codes(spark, table_path(tables, "fee_codes"))


def reference_sql(name: str) -> str | None:
    """The plain-SQL statement of query ``name``, or None when there is none."""
    res = resources.files(__package__).joinpath(f"{name}.sql")
    return res.read_text(encoding="utf-8") if res.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
