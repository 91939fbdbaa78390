"""A Parquet table kept as numbered slices, for exactly-once additions without a table format.

Each write goes to a folder of its own, ``<root>/v=<version>/write=<number>``, and nothing is
ever deleted. Of a version, readers take the last write that has a ``_SUCCESS`` marker. Writing
the same version again therefore replaces it, so a retried streaming micro-batch (which reuses
its batch id as the version) is idempotent. Spark's Hadoop file system API does the listing, so
the root may be any shared store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers of the subfolders named ``<prefix>=<number>``."""
    fs, path = _fs_and_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(name[len(prefix) + 1 :]) for name in names if name.startswith(f"{prefix}="))


def _last_write(spark: SparkSession, root: str, version: int) -> str | None:
    """Folder of the last complete write of a version."""
    for number in reversed(_numbered(spark, f"{root}/v={version}", "write")):
        folder = f"{root}/v={version}/write={number}"
        fs, marker = _fs_and_path(spark, f"{folder}/_SUCCESS")
        if fs.exists(marker):
            return folder
    return None


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions under ``root``, ascending."""
    return [v for v in _numbered(spark, root, "v") if _last_write(spark, root, v)]


def slices(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The rows of all committed slices (below ``before`` if given), or None without any."""
    found = [_last_write(spark, root, v) for v in _numbered(spark, root, "v") if before is None or v < before]
    paths = [p for p in found if p]
    return spark.read.parquet(*paths) if paths else None


def latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The rows of the newest committed slice (below ``before`` if given), or None without any."""
    found = [v for v in versions(spark, root) if before is None or v < before]
    return spark.read.parquet(_last_write(spark, root, found[-1])) if found else None


def write_version(df: DataFrame, root: str, version: int, *partition_by: str) -> None:
    """Store ``df`` as slice ``version``, in place of what that slice held."""
    earlier = _numbered(df.sparkSession, f"{root}/v={version}", "write")
    number = earlier[-1] + 1 if earlier else 0
    df.write.partitionBy(*partition_by).parquet(f"{root}/v={version}/write={number}")


def write_next(df: DataFrame, root: str, *partition_by: str) -> None:
    """Store ``df`` as a new version, which ``latest`` then returns."""
    earlier = _numbered(df.sparkSession, root, "v")
    write_version(df, root, earlier[-1] + 1 if earlier else 0, *partition_by)
