"""Reading headered CSV files of labelled reviews.

Spark's CSV reader does the parsing (quoted fields may hold commas, line breaks and
doubled quotes, hence ``multiLine``). Every field is read as text first; the 19
missing-value tokens then become null, quoted or not, and each column gets the first type
that fits all its values (bigint, double, boolean, else string), decided for all columns
in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textwatch.operators.uploads import FLOAT_FIELD, INT_FIELD, NA_TOKENS

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV file(s) with missing-value tokens and inferred column types.

    Raises FileNotFoundError when no file matches ``path``, and ValueError when a record has
    more fields than the header.
    """
    if not _exists(spark, path):
        raise FileNotFoundError(f"no CSV file matches {path}")
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", "\u0000")
    )
    named = reader.csv(path).schema
    surplus = "_surplus"
    while surplus in named.names:
        surplus += "_"
    whole = reader.schema(T.StructType([*named.fields, T.StructField(surplus, T.StringType())])).csv(path)
    raw = whole.drop(surplus)
    na = list(NA_TOKENS)
    text = raw.select([F.when(F.col(f"`{c}`").isin(na), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    checks = []
    for i, c in enumerate(text.columns):
        v = F.col(f"`{c}`")
        checks += [
            F.count(v).alias(f"n{i}"),
            F.count(F.when(v.rlike(INT_FIELD) & v.try_cast("bigint").isNotNull(), 1)).alias(f"i{i}"),
            F.count(F.when(v.rlike(FLOAT_FIELD), 1)).alias(f"f{i}"),
            F.count(F.when(F.lower(v).isin("true", "false"), 1)).alias(f"b{i}"),
        ]
    too_long = whole.where(F.col(surplus).isNotNull()).count()
    if too_long:
        raise ValueError(f"{too_long} records in {path} have more fields than the header")
    stats = text.agg(*checks).first() if checks else None
    out = []
    for i, c in enumerate(text.columns):
        v = F.col(f"`{c}`")
        n = stats[f"n{i}"]
        if n == 0 or stats[f"f{i}"] == n and stats[f"i{i}"] < n:
            out.append(v.cast("double").alias(c))
        elif stats[f"i{i}"] == n:
            out.append(v.cast("bigint").alias(c))
        elif stats[f"b{i}"] == n:
            out.append((F.lower(v) == "true").alias(c))
        else:
            out.append(v.alias(c))
    return text.select(out)
