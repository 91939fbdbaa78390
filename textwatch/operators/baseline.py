"""A frozen drift baseline: what later values of each monitored feature are compared with.

Freezing turns the baseline's values into a table of bins. A numeric feature has equal-width bins
with their edges, a categorical one has a bin for each category; both have the count and the share
of the baseline's values in the bin. The counts of each distinct numeric value are kept beside the
bins, since the KS test needs them. Stored together as one version, they are replaced in one step,
and every check that reads them compares with the same baseline, whatever became of the table that
it was taken from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textwatch.operators import drift
from textwatch.sources import versioned

BINS = "bins"
VALUES = "values"
_UNUSABLE, _OUTSIDE = -1, 0


def feature_rows(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], *keep: str) -> DataFrame:
    """``keep..., feature, number, category``: one row per input row and feature."""
    no_number, no_category = F.lit(None).cast("double").alias("number"), F.lit(None).cast("string").alias("category")
    features = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("number"), no_category) for f in numeric]
    features += [F.struct(F.lit(f).alias("feature"), no_number, F.col(f).cast("string").alias("category")) for f in categorical]
    return rows.select(*keep, F.inline(F.array(*features)))


def count_features(rows: DataFrame, *by: str) -> DataFrame:
    """``by..., feature, number, category, n``: how often each value occurs."""
    return rows.groupBy(*by, "feature", "number", "category").agg(F.count(F.lit(1)).alias("n"))


def _bin(number, edges):
    """1-based bin of a number; the last bin holds its upper edge too."""
    inside = number.between(F.element_at(edges, 1), F.element_at(edges, -1))
    at = F.least(F.size(F.filter(edges, lambda e: e <= number)), F.size(edges) - 1)
    return F.when(~drift.finite(number), _UNUSABLE).when(inside, at).otherwise(_OUTSIDE)


def freeze(counts: DataFrame, numeric: Sequence[str], k: int = 10) -> DataFrame:
    """The baseline of counted feature values (``feature, number, category, n``).

    Columns: part, feature, bin, lower, upper, category, n, share, value. Rows of part ``bins``
    have all but the last; those of part ``values`` have feature, n and value. Null, NaN and
    infinite values are ignored. A numeric feature without values has bins from 0 to 1, and null
    shares; a categorical one without values has no bins.
    """
    spark = counts.sparkSession
    numbers = counts.where(drift.finite(F.col("number"))).groupBy("feature", F.col("number").alias("value")).agg(F.sum("n").alias("n"))
    named = spark.createDataFrame([(f,) for f in numeric], "feature string")
    table, _, _ = drift.baseline_edges(numbers, named, ["feature"], k)
    edges = table.select("feature", F.array(*(f"_e{i}" for i in range(k + 1))).alias("edges"))
    held = numbers.join(F.broadcast(edges), "feature").groupBy("feature", _bin(F.col("value"), F.col("edges")).alias("bin")).agg(F.sum("n").alias("n"))
    grid = edges.select("feature", "edges", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("bin"))
    numeric_bins = grid.join(held, ["feature", "bin"], "left").select(
        "feature", "bin", F.get("edges", F.col("bin") - 1).alias("lower"), F.get("edges", "bin").alias("upper"),
        F.lit(None).cast("string").alias("category"), F.coalesce("n", F.lit(0)).alias("n"),
    )
    categories = counts.where(F.col("category").isNotNull()).groupBy("feature", "category").agg(F.sum("n").alias("n"))
    number = F.row_number().over(Window.partitionBy("feature").orderBy("category"))
    nothing = F.lit(None).cast("double")
    category_bins = categories.select("feature", number.alias("bin"), nothing.alias("lower"), nothing.alias("upper"), "category", "n")
    bins = numeric_bins.union(category_bins)
    total = F.sum("n").over(Window.partitionBy("feature"))
    bins = bins.select(F.lit(BINS).alias("part"), "*", F.when(total > 0, F.col("n") / total).alias("share"))
    return bins.unionByName(numbers.select(F.lit(VALUES).alias("part"), "feature", "n", "value"), allowMissingColumns=True)


def store(baseline: DataFrame, root: str) -> None:
    """Make ``baseline`` the current one under ``root``; readers see the old or the new one, whole."""
    versioned.write_next(baseline.repartition(1, "part"), root, "part")


def load(spark: SparkSession, root: str) -> DataFrame | None:
    """The current baseline under ``root``, or None without any."""
    return versioned.latest(spark, root)


def bins_of(baseline: DataFrame) -> DataFrame:
    """``feature, bin, lower, upper, category, n, share`` of a baseline."""
    return baseline.where(F.col("part") == BINS).select("feature", F.col("bin").cast("int").alias("bin"), "lower", "upper", "category", "n", "share")


def _psi_term(expected, actual):
    e, a = (F.when(x == 0, F.lit(drift.EPSILON)).otherwise(x) for x in (expected, actual))
    return (e - a) * F.log(e / a)


def drift_from_baseline(baseline: DataFrame, counts: DataFrame, by: str) -> DataFrame:
    """PSI and KS of each group of counted values (``by, feature, number, category, n``) against the baseline.

    One row per group and feature: psi, n_baseline, n_day (values inside the bins), n_out_of_range,
    and for numeric features ks_d, ks_p and ks_method. ``counts`` is read several times.
    """
    bins = bins_of(baseline)
    numeric_bins = bins.where(F.col("category").isNull()).groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("bin", "lower", "upper", "n", "share"))).alias("bins"))
    # One row per numeric feature.
    numeric_bins = F.broadcast(numeric_bins.withColumn("edges", F.concat(F.col("bins.lower"), F.array(F.element_at("bins", -1)["upper"]))))

    binned = counts.join(numeric_bins, "feature").groupBy(by, "feature", _bin(F.col("number"), F.col("edges")).alias("bin")).agg(F.sum("n").alias("n"))
    days = binned.groupBy(by, "feature").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("held"), F.coalesce(F.sum(F.when(F.col("bin") > 0, F.col("n"))), F.lit(0)).alias("n_day")
    )
    days = days.join(numeric_bins, "feature").withColumn("n_baseline", F.aggregate("bins.n", F.lit(0).cast("long"), lambda s, n: s + n))
    held = lambda b: F.coalesce(F.try_element_at(F.col("held"), b), F.lit(0))
    terms = F.transform("bins", lambda b: _psi_term(b["share"], F.try_divide(held(b["bin"]), F.col("n_day"))))
    psi = F.when((F.col("n_day") > 0) & (F.col("n_baseline") > 0), F.aggregate(terms, F.lit(0.0), lambda s, t: s + t))
    days = days.select(by, "feature", psi.alias("psi"), "n_baseline", "n_day", held(F.lit(_OUTSIDE)).alias("n_out_of_range"))

    values = baseline.where(F.col("part") == VALUES).select("feature", "value", "n")
    numbers = counts.join(numeric_bins.select("feature"), "feature", "left_semi").select(by, "feature", F.col("number").alias("value"), "n")
    ks = drift.ks_two_sample(values, numbers, keys=["feature"], groups=[by], weight="n")
    days = days.join(ks.select(by, "feature", F.col("d").alias("ks_d"), F.col("p").alias("ks_p"), F.col("method").alias("ks_method")), [by, "feature"])

    # Features without numeric bins are categorical. A category new since the baseline has no bin.
    categories = counts.join(numeric_bins.select("feature"), "feature", "left_anti").select(by, "feature", F.col("category").alias("value"), "n")
    known = bins.where(F.col("category").isNotNull()).select("feature", F.col("category").alias("value"), "n")
    other = drift.psi_categorical(known, categories, keys=["feature"], groups=[by], weight="n")
    other = other.select(by, "feature", "psi", F.col("n_expected").alias("n_baseline"), F.col("n_actual").alias("n_day"), F.lit(0).cast("long").alias("n_out_of_range"))
    return days.unionByName(other, allowMissingColumns=True)
