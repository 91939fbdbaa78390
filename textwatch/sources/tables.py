"""Reading the monitored tables.

Tables are Parquet, one folder or file per table under a data folder. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """The stored schema of a table, for declaring stream sources."""
    return spark.read.parquet(table_path(data_dir, name)).schema


def table_stamp(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Path, number of rows and latest file time of a table: changes when its data do.

    Read from the files' metadata, without any column.
    """
    found = read_table(spark, data_dir, name).agg(F.count(F.lit(1)), F.max("_metadata.file_modification_time")).first()
    return (table_path(data_dir, name), *found)


#: Most rows of text that one task should tokenise, score or keep.
ROWS_PER_TASK = 20_000


def table_rows(spark: SparkSession, data_dir: str, name: str) -> int:
    """Number of rows of a table, from the files' metadata."""
    return read_table(spark, data_dir, name).count()


def task_count(spark: SparkSession, rows: int) -> int:
    """Partitions for work on so many rows of text: one for each core, or more of at most ``ROWS_PER_TASK`` rows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, rows: int = 0) -> DataFrame:
    """Give CPU-heavy per-row work (tokenising, scoring, parsing) every core, and small tasks.

    A table that compresses well scans as few partitions, however many rows it has. It is spread
    round-robin over the session's default parallelism, and over one partition for each
    ``ROWS_PER_TASK`` rows if ``rows``, their number or an upper bound, is given. Inputs that
    already have that many partitions are left alone.
    """
    target = task_count(df.sparkSession, rows)
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)
