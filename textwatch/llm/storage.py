"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textwatch.session import fresh_dir


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps read the files instead of repeating the work, and none of it is lost with an
    executor.
    """
    path = fresh_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
