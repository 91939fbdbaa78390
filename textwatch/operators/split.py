"""Exact, repeatable train/test holdouts.

Row order inside a class is the lower-case hex MD5 of ``"<seed>:<key>"``, then the key,
so the split depends only on the data, never on partitioning. Class quotas are exact
(largest-remainder rounding). With few classes, their counts reach the driver and the table
of their boundaries is broadcast; with many, both stay distributed, and the split is the same.
Only the rows in each class's boundary bucket are ranked, so no task ever holds a whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textwatch.operators.joins import attach
from textwatch.session import work_dir

# Hash-bucket width of the split, in hex digits of the MD5: at least 3 (4096 buckets), and
# wide enough that a bucket holds about ROWS_PER_BUCKET rows, since the one boundary bucket
# of each class is ranked in a single task.
BUCKET_HEX_DIGITS = 3
ROWS_PER_BUCKET = 50_000


def bucket_digits(n: int) -> int:
    """Hex digits of the hash bucket for a corpus of ``n`` rows (3 to 8)."""
    digits = BUCKET_HEX_DIGITS
    while digits < 8 and n / 16**digits > ROWS_PER_BUCKET:
        digits += 1
    return digits


# Beyond so many classes, their counts aren't collected or broadcast.
MAX_CLASSES = 100_000


def split_sizes(class_counts: dict, test_size: float = 0.2, stratify: bool = True) -> dict:
    """Per-class ``(n_train, n_test)`` of a holdout, as exact integers.

    ``n_test = ceil(test_size * n)`` in doubles; each class gets ``floor(n_c * n_train / n)``
    train rows, and leftover train slots go to the largest remainders, ties to the smaller
    class. Raises ValueError when a class has one row or a side gets fewer rows than there
    are classes (stratified), or when either side would be empty.
    """
    n = sum(class_counts.values())
    if n == 0:
        raise ValueError("cannot split an empty corpus")
    n_test = math.ceil(float(test_size) * n)
    n_train = n - n_test
    if not stratify:
        if n_train <= 0 or n_test <= 0:
            raise ValueError(f"split of {n} rows leaves one side empty")
        return {None: (n_train, n_test)}
    k = len(class_counts)
    _check_sides(k, min(class_counts.values()), n_train, n_test)
    labels = sorted(class_counts)
    base = {c: (class_counts[c] * n_train) // n for c in labels}
    remainder = {c: class_counts[c] * n_train - base[c] * n for c in labels}
    leftover = n_train - sum(base.values())
    for c in sorted(labels, key=lambda c: -remainder[c])[:leftover]:
        base[c] += 1
    return {c: (base[c], class_counts[c] - base[c]) for c in labels}


def hash_order(key_col: str, seed: int = 42):
    """The seeded MD5 that orders rows within a class."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))


def _few_class_counts(df: DataFrame, label_col: str) -> dict | None:
    """Rows per class, or None if there are more than MAX_CLASSES."""
    rows = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        return None
    if any(r[label_col] is None for r in rows):
        raise ValueError("null labels cannot be split; drop them first")
    return {r[label_col]: r["count"] for r in rows}


def class_counts(df: DataFrame, label_col: str) -> dict:
    """Rows per class, for reports that list them; raises ValueError beyond MAX_CLASSES."""
    counts = _few_class_counts(df, label_col)
    if counts is None:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    return counts


def _check_sides(k: int, fewest: int, n_train: int, n_test: int) -> None:
    """Raise ValueError unless every one of ``k`` classes can have rows on both sides."""
    if fewest < 2:
        raise ValueError("a class has only one row; it cannot be split stratified")
    if n_train < k or n_test < k:
        raise ValueError(f"a side of the split gets fewer rows than the {k} classes")


def class_quotas(labels: DataFrame, test_size: float = 0.2) -> tuple[DataFrame, int]:
    """Train rows per class as (_label, _quota), and the number of rows, for any number of classes.

    ``labels`` has the column ``_label``. The rounding is that of ``split_sizes``. Classes are
    sorted by remainder over all partitions; only the partitions' sizes reach the driver, to find
    where the leftover train slots end.
    """
    work_dir(labels.sparkSession)
    classes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    totals = classes.agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("k"), F.min("_n").alias("fewest"), F.count_if(F.col("_label").isNull()).alias("nulls")
    ).first()
    if not totals["n"]:
        raise ValueError("cannot split an empty corpus")
    if totals["nulls"]:
        raise ValueError("null labels cannot be split; drop them first")
    n_test = math.ceil(float(test_size) * totals["n"])
    n_train = totals["n"] - n_test
    _check_sides(totals["k"], totals["fewest"], n_train, n_test)

    # Decimals, since the product of two row counts can exceed a long.
    share = F.col("_n").cast("decimal(19,0)") * F.lit(n_train).cast("decimal(19,0)")
    base = F.expr(f"(_share - _share % {totals['n']}BD) / {totals['n']}BD").cast("long")
    rounded = classes.withColumn("_share", share).select("_label", base.alias("_base"), F.expr(f"_share % {totals['n']}BD").alias("_remainder"))
    order = [F.desc("_remainder"), F.asc("_label")]
    ranked = rounded.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()

    # The id holds the partition above bit 33 and the place within it below.
    parts = ranked.groupBy(F.shiftright("_at", 33).alias("part")).agg(F.count(F.lit(1)).alias("size"), F.sum("_base").alias("base")).orderBy("part").collect()
    left = n_train - sum(p["base"] for p in parts)
    end = 0
    for part in parts:
        end = (part["part"] << 33) + min(left, part["size"])
        left -= min(left, part["size"])
        if not left:
            break
    quota = F.col("_base") + (F.col("_at") < end).cast("long")
    return ranked.select("_label", quota.alias("_quota")), totals["n"]


def _quota_frame(spark: SparkSession, quotas: dict, label_type: T.DataType) -> DataFrame:
    schema = T.StructType([T.StructField("_label", label_type), T.StructField("_quota", T.LongType())])
    return spark.createDataFrame([(c, q[0]) for c, q in quotas.items()], schema)


def assign_split(
    df: DataFrame,
    key_col: str,
    label_col: str | None,
    test_size: float = 0.2,
    seed: int = 42,
    counts: dict | None = None,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') with exact per-class quotas.

    ``label_col=None`` gives the unstratified holdout (one stratum). Copies of a row share
    key and hash; they tie, and which copy lands on which side does not change the output.
    ``counts`` (rows per class) may be passed when already known, saving a pass.
    """
    spark = df.sparkSession
    cols = df.columns
    stratified = label_col is not None
    # The stratum column; an unstratified split has a single stratum and no such column,
    # so that no join is keyed on a constant.
    lk = ["_label"] if stratified else []
    work = df.withColumn("_h", hash_order(key_col, seed))
    if stratified:
        work = work.withColumn("_label", F.col(label_col))
    if stratified and counts is None:
        counts = _few_class_counts(work, "_label")
    many = stratified and counts is None
    sent = (lambda rows: rows) if many else F.broadcast
    if many:
        quota, n = class_quotas(work.select("_label"), test_size)
    else:
        if counts is None:
            counts = {0: work.count()}
        elif not stratified:
            counts = {0: sum(counts.values())}
        sizes = split_sizes(counts, test_size, stratify=stratified)
        if not stratified:
            sizes = {0: sizes[None]}
        n = sum(counts.values())
        if stratified:
            quota = _quota_frame(spark, sizes, work.schema["_label"].dataType)
    digits = bucket_digits(n)
    work = work.withColumn("_b", F.conv(F.substring("_h", 1, digits), 16, 10).cast("long"))

    # Rows per (class, bucket): a small table, at most classes x 16**digits rows.
    buckets = work.groupBy(*lk, "_b").agg(F.count(F.lit(1)).alias("_n"))
    if stratified:
        buckets = buckets.join(sent(quota), "_label")
    else:
        buckets = buckets.withColumn("_quota", F.lit(sizes[0][0]))
    by_class = Window.partitionBy(*lk).orderBy("_b")
    boundary = (
        buckets.withColumn("_incl", F.sum("_n").over(by_class.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_before", F.col("_incl") - F.col("_n"))
        .where(F.col("_incl") >= F.col("_quota"))
        .groupBy(*lk)
        .agg(F.min(F.struct("_b", "_before", "_quota")).alias("_m"))
        .select(*lk, F.col("_m._b").alias("_cut"), F.col("_m._before").alias("_before"), F.col("_m._quota").alias("_quota"))
    )
    if stratified:
        marked = work.join(sent(boundary), "_label")
    else:
        marked = attach(work, boundary, [], ["_cut", "_before", "_quota"])
    decided = marked.where(F.col("_b") != F.col("_cut")).withColumn(
        "split", F.when(F.col("_b") < F.col("_cut"), F.lit("train")).otherwise(F.lit("test"))
    )
    # Only the boundary bucket of each class is ranked (about n / 4096 rows per class).
    in_cut = Window.partitionBy(*lk).orderBy("_h", key_col)
    ranked = (
        marked.where(F.col("_b") == F.col("_cut"))
        .withColumn("_r", F.row_number().over(in_cut))
        .withColumn(
            "split",
            F.when(F.col("_before") + F.col("_r") <= F.col("_quota"), F.lit("train")).otherwise(F.lit("test")),
        )
    )
    keep = [*cols, "split"]
    return decided.select(*keep).unionByName(ranked.select(*keep))


def split_size_rows(df: DataFrame, label_col: str, test_size: float = 0.2) -> list[tuple]:
    """``(label, n, n_train, n_test)`` per class, sorted by label."""
    counts = class_counts(df, label_col)
    sizes = split_sizes(counts, test_size)
    return [(c, counts[c], sizes[c][0], sizes[c][1]) for c in sorted(sizes)]
