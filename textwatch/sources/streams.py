"""Stream sources over the table folders.

A table stored as a folder is streamed as that folder. A table stored as a single
Parquet file is streamed from its parent folder with a file-name filter, because a file
stream source needs a directory. The schema is always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textwatch.sources.tables import table_path, table_schema
from textwatch.sources.versioned import _fs_and_path


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table in arrival (modification-time) order."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(table_schema(spark, data_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = _fs_and_path(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
