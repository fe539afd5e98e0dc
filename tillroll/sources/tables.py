"""Reading and writing the pipeline's Parquet tables.

Every read passes the declared schema, so an empty or partitioned table
comes back with the right column types and order.  Raw only ever appends;
models are replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import FEE_CODES_SCHEMA, LANDING_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from ..session import new_work_folder

# Event ids are hashes in hex: Parquet's default, Snappy, can't shrink them, Zstandard halves them.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table (a file or a partitioned folder) with its declared schema.

    Partition columns found in folder names take the declared type, and
    the columns come back in declared order.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw invoice-line table: twelve columns, ``load_date`` typed as a date."""
    return read_table(spark, path, RAW_SCHEMA)


def read_landing_rows(spark: SparkSession, path: str) -> DataFrame:
    """Workbook rows waiting to be loaded; the business cells stay text."""
    return read_table(spark, path, LANDING_SCHEMA)


def read_fee_codes(spark: SparkSession, path: str) -> DataFrame:
    """The fee and adjustment codes with their kind and label."""
    return read_table(spark, path, FEE_CODES_SCHEMA)


def create_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Make sure a raw table exists at ``path``; existing rows are left as they are.

    Appending zero rows creates the folder when it is missing and is a
    no-op otherwise; the empty table is readable at once because reads
    always carry the schema.
    """
    spark.createDataFrame([], RAW_SCHEMA).write.mode("append").partitionBy("load_date").parquet(path)
    return read_raw_events(spark, path)


def clustered(df: DataFrame, column: str) -> DataFrame:
    """Group rows by the partition column before a partitioned write.

    The ``rebalance`` hint lets adaptive execution split a partition value
    that holds a large share of the rows and merge small ones, so each
    output partition gets few, well-sized files instead of one file per
    task and value.
    """
    return df.hint("rebalance", column)


def raw_append(batch: DataFrame, path: str, observed: Observation | None = None) -> None:
    """Append a typed batch to the raw table, partitioned by ``load_date``.

    Append never touches existing partitions, so earlier loads survive and
    a repeated append adds the rows again.  The file commit protocol makes
    the append all-or-nothing: a failing batch leaves the table unchanged.

    ``observed`` gets the number of rows and their first and last invoice
    time, counted as they are written, so no second pass over them is needed.
    """
    rows = clustered(batch.select(*RAW_COLUMNS), "load_date")
    if observed is not None:
        first, last = F.min("invoice_date").alias("first_invoice_at"), F.max("invoice_date").alias("last_invoice_at")
        rows = rows.observe(observed, F.count(F.lit(1)).alias("row_count"), first, last)
    rows.write.mode("append").partitionBy("load_date").parquet(path)


def table_replace(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table whole."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def intermediate(df: DataFrame, purpose: str) -> DataFrame:
    """Store rows that several later steps read, in the folder of intermediate tables, and read them back."""
    path = new_work_folder(df.sparkSession, purpose)
    table_replace(df, path)
    return read_table(df.sparkSession, path, df.schema)


def table_replace_partitioned(df: DataFrame, path: str, by: str = "load_date") -> None:
    """Replace a partitioned table whole: partitions absent from ``df`` vanish.

    The write sets static partition overwrite for itself, so a session set
    to dynamic overwrite cannot leave stale partitions behind.
    """
    (
        clustered(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", COMPRESSION)
        .partitionBy(by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, by: str = "load_date") -> None:
    """Replace the partitions that ``df`` has rows for; all others stay as they are.

    ``df`` may be read from the table itself: new files are written beside it and take the place of the old
    ones when all are complete.
    """
    rows = clustered(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    rows.partitionBy(by).parquet(path)


RAW_DESCRIPTION = "Invoice lines as loaded: one row per workbook row and load, append-only, partitioned by load date."


def create_described_raw_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the raw table as ``name`` in the session's catalog, with its description, if it is absent.

    The data lies in ``path``. An existing table, its rows and its description stay as they are.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (load_date)"
        f" LOCATION '{path}' COMMENT '{RAW_DESCRIPTION}'"
    )


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a catalog table, with the table's description and number of rows."""
    table = spark.catalog.getTable(name)
    columns = [(k, c.name, c.dataType, c.isPartition, table.description) for k, c in enumerate(spark.catalog.listColumns(name), 1)]
    schema = "position int, column_name string, data_type string, is_partition boolean, table_description string"
    return spark.createDataFrame(columns, schema).withColumn("row_count", F.lit(spark.table(name).count()).cast("bigint"))
