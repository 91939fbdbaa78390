"""Distribution drift: histograms, category shares, PSI and two-sample KS.

All operators compare an *expected* sample (the baseline) with an *actual* one, in bulk:

* ``keys`` are columns on both sides; each key value is its own comparison with its
  own baseline (for example one comparison per hotel, or per monitored feature);
* ``groups`` are columns of the actual side only; every group is compared with the
  same per-key baseline (for example one comparison per arrival day).

Values that are null, NaN or infinite are ignored; repeats count. Baselines are frozen
as small per-key tables (edges, shares, counts) joined on the keys; a comparison without
keys takes them as scalar subqueries. No baseline is replicated per group.

PSI is ``sum((e - a) * ln(e / a))`` over bins or categories, where shares divide by the
in-range count and shares of exactly 0 become 1e-8 (no renormalising). Numeric bins are
``k`` equal-width bins over the baseline range, edges ``lo + i * ((hi - lo) / k)`` with
the last edge exactly ``hi``; bins are ``[left, right)`` except the last, which is
closed; a constant baseline ``c`` uses ``[c - 0.5, c + 0.5]`` and an empty one ``[0, 1]``.
Actual values outside the range are dropped and counted in ``n_out_of_range``.

Categorical PSI sums over the categories of each group's actual side, joined to the
baseline shares, and adds the baseline-only categories as the per-key total of their
terms less the matched ones (nothing when every baseline category is matched).

The KS statistic ``d`` is the largest gap between the empirical CDFs. It is evaluated at
the actual side's distinct values, just at and just below each, against the baseline's
running counts; that covers every point where the gap can peak. Running counts come from
windows over value-ordered data, cut into ranges at approximate quantiles when a
comparison holds too many distinct values for one task, with per-range offsets added
from a small table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textwatch.functions.ks import EXACT_MAX_N, p_value_series
from textwatch.operators.joins import attach

EPSILON = 1e-8
# Distinct (comparison, value) rows a single window task may take before the KS
# computation cuts the values into quantile ranges.
KS_ROWS_PER_TASK = 2_000_000


def finite(col: Column) -> Column:
    """True for a usable numeric value: not null, not NaN, not infinite."""
    c = col.cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _count(weight: str | None):
    """Rows, or the sum of a count column when the input is already aggregated."""
    return F.sum(weight) if weight else F.count(F.lit(1))


def _frame(expected: DataFrame, actual: DataFrame, keys: list[str], groups: list[str]) -> DataFrame:
    """The comparisons to report: every (key, group) of the actual side, or every key."""
    if groups:
        return actual.select(*keys, *groups).distinct()
    if keys:
        return expected.select(*keys).union(actual.select(*keys)).distinct()
    return expected.sparkSession.range(1).select()


# ---------------------------------------------------------------- numeric bins


def _edge_columns(k: int) -> list[str]:
    return [f"_e{i}" for i in range(k + 1)]


def baseline_edges(expected: DataFrame, all_keys: DataFrame | None, keys: list[str], bins: int | Sequence[float]) -> tuple[DataFrame | None, int, list[float] | None]:
    """Per-key bin edges ``_e0.._ek`` from the baseline values (or fixed edges).

    Returns ``(table, k, fixed)``: fixed edges need no table.
    """
    if not isinstance(bins, int):
        edges = [float(e) for e in bins]
        if len(edges) < 2 or any(b < a for a, b in zip(edges, edges[1:])):
            raise ValueError("bin edges must be a non-decreasing list of at least two values")
        return None, len(edges) - 1, edges
    k = int(bins)
    if k < 1:
        raise ValueError("need at least one bin")
    vals = expected.where(finite(F.col("value"))).withColumn("value", F.col("value").cast("double"))
    stats = vals.groupBy(*keys).agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    if keys:
        # Keys whose baseline has no usable value get the [0, 1] range.
        stats = all_keys.join(stats, keys, "left")
    empty = F.col("_lo0").isNull()
    same = F.col("_lo0") == F.col("_hi0")
    lo = F.when(empty, F.lit(0.0)).when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0"))
    hi = F.when(empty, F.lit(1.0)).when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0"))
    table = stats.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(k))
    cols = [F.col("_lo").alias("_e0")]
    cols += [(F.col("_lo") + F.lit(float(i)) * width).alias(f"_e{i}") for i in range(1, k)]
    cols += [F.col("_hi").alias(f"_e{k}")]
    return table.select(*keys, *cols), k, None


def _with_edges(df: DataFrame, table: DataFrame | None, fixed: list[float] | None, keys: list[str], k: int) -> DataFrame:
    if fixed is not None:
        return df.select("*", *[F.lit(e).alias(c) for e, c in zip(fixed, _edge_columns(k))])
    return attach(df, table, keys, _edge_columns(k), how="inner")


def _bin_of(k: int) -> Column:
    """1-based bin of ``value`` against edge columns, null when out of range."""
    v = F.col("value")
    inside = (v >= F.col("_e0")) & (v <= F.col(f"_e{k}"))
    idx = F.lit(1)
    for i in range(1, k):
        idx = idx + F.when(v >= F.col(f"_e{i}"), 1).otherwise(0)
    return F.when(inside, idx)


def histogram(
    expected: DataFrame,
    actual: DataFrame,
    bins: int | Sequence[float] = 10,
    keys: Sequence[str] = (),
    groups: Sequence[str] = (),
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Bin counts of both sides on the baseline's edges.

    Inputs have ``keys..., value`` (expected) and ``keys..., groups..., value`` (actual).
    Returns ``(bins_df, frame, k)``: ``bins_df`` has ``keys..., groups..., bin, lower,
    upper, n_expected, n_actual`` for every bin of every comparison; ``frame`` has
    ``keys..., groups..., n_out_of_range``.
    """
    keys, groups = list(keys), list(groups)
    all_keys = expected.select(*keys).union(actual.select(*keys)).distinct() if keys else None
    table, k, fixed = baseline_edges(expected, all_keys, keys, bins)

    def binned(df: DataFrame) -> DataFrame:
        usable = df.where(finite(F.col("value"))).withColumn("value", F.col("value").cast("double"))
        return _with_edges(usable, table, fixed, keys, k).withColumn("bin", _bin_of(k))

    exp_counts = binned(expected).where(F.col("bin").isNotNull()).groupBy(*keys, "bin").agg(_count(weight).alias("n_expected"))
    act = binned(actual)
    act_counts = act.where(F.col("bin").isNotNull()).groupBy(*keys, *groups, "bin").agg(_count(weight).alias("n_actual"))
    out_counts = act.where(F.col("bin").isNull()).groupBy(*keys, *groups).agg(_count(weight).alias("n_out_of_range"))

    frame = _frame(expected, actual, keys, groups)
    edge_array = F.array(*[F.col(c) for c in _edge_columns(k)])
    grid = _with_edges(frame, table, fixed, keys, k).select(
        *keys, *groups, F.explode(F.sequence(F.lit(1), F.lit(k))).alias("bin"), edge_array.alias("_edges")
    )
    bins_df = (
        grid.join(exp_counts, [*keys, "bin"], "left")
        .join(act_counts, [*keys, *groups, "bin"], "left")
        .select(
            *keys,
            *groups,
            F.col("bin").cast("int").alias("bin"),
            F.element_at("_edges", F.col("bin")).alias("lower"),
            F.element_at("_edges", F.col("bin") + 1).alias("upper"),
            F.coalesce("n_expected", F.lit(0)).cast("long").alias("n_expected"),
            F.coalesce("n_actual", F.lit(0)).cast("long").alias("n_actual"),
        )
    )
    frame = attach(frame, out_counts, [*keys, *groups], ["n_out_of_range"]).select(
        *keys, *groups, F.coalesce("n_out_of_range", F.lit(0)).cast("long").alias("n_out_of_range")
    )
    return bins_df, frame, k


def psi_from_counts(cells: DataFrame, by: Sequence[str], e_count: str = "n_expected", a_count: str = "n_actual") -> DataFrame:
    """``by..., psi, n_expected, n_actual`` from per-cell counts (every cell present).

    Shares divide by each side's total over the cells; psi is null when a side is empty.
    """
    by = list(by)
    totals = cells.groupBy(*by).agg(F.sum(e_count).alias("_ne"), F.sum(a_count).alias("_na"))
    e = F.col(e_count) / F.col("_ne")
    a = F.col(a_count) / F.col("_na")
    e0 = F.when(e == 0, F.lit(EPSILON)).otherwise(e)
    a0 = F.when(a == 0, F.lit(EPSILON)).otherwise(a)
    term = (e0 - a0) * F.log(e0 / a0)
    both = (F.col("_ne") > 0) & (F.col("_na") > 0)
    psi = (
        attach(cells, totals, by, ["_ne", "_na"], how="inner")
        .groupBy(*by)
        .agg(F.sum(F.when(both, term)).alias("_psi"), F.first("_ne").alias("_ne"), F.first("_na").alias("_na"))
    )
    return psi.select(
        *by,
        F.when(both, F.col("_psi")).alias("psi"),
        F.coalesce("_ne", F.lit(0)).cast("long").alias("n_expected"),
        F.coalesce("_na", F.lit(0)).cast("long").alias("n_actual"),
    )


def psi_numeric(
    expected: DataFrame,
    actual: DataFrame,
    bins: int | Sequence[float] = 10,
    keys: Sequence[str] = (),
    groups: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """``keys..., groups..., psi, n_expected, n_actual, n_out_of_range`` per comparison.

    With ``weight``, each input row stands for that many values (pre-aggregated counts).
    """
    bins_df, frame, _ = histogram(expected, actual, bins, keys, groups, weight=weight)
    by = [*keys, *groups]
    psi = psi_from_counts(bins_df, by)
    if by:
        return psi.join(frame, by)
    return psi.select("*", frame.select("n_out_of_range").scalar().alias("n_out_of_range"))


# ---------------------------------------------------------------- categories


def category_shares(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """``value, share_expected, share_actual`` over the union of values (0 where absent)."""
    value = F.col("value").cast("string")
    exp = expected.where(F.col("value").isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("_ce"))
    act = actual.where(F.col("value").isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("_ca"))
    n_e = exp.select(F.sum("_ce")).scalar()
    n_a = act.select(F.sum("_ca")).scalar()
    return exp.join(act, "value", "full_outer").select(
        "value",
        F.coalesce(F.col("_ce") / n_e, F.lit(0.0)).alias("share_expected"),
        F.coalesce(F.col("_ca") / n_a, F.lit(0.0)).alias("share_actual"),
    )


def psi_categorical(expected: DataFrame, actual: DataFrame, keys: Sequence[str] = (), groups: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """``keys..., groups..., psi, n_categories, n_expected, n_actual`` per comparison.

    Each category of a comparison's actual side is joined to its baseline share; the
    baseline-only categories add ``T - matched`` where ``T`` is the per-key sum of their
    terms ``(e - 1e-8) * ln(e / 1e-8)``. The work grows with the categories actually
    present, never with baseline categories times groups.
    """
    keys, groups = list(keys), list(groups)
    by = [*keys, *groups]
    value = F.col("value").cast("string")
    base = expected.where(F.col("value").isNotNull()).groupBy(*keys, value.alias("value")).agg(_count(weight).alias("_ce"))
    per_key = base.groupBy(*keys).agg(F.sum("_ce").alias("_ne"), F.count(F.lit(1)).alias("_nb"))
    e = F.col("_ce") / F.col("_ne")
    shares = attach(base, per_key, keys, ["_ne"], how="inner").select(
        *keys, "value", e.alias("_e"), ((e - F.lit(EPSILON)) * F.log(e / F.lit(EPSILON))).alias("_t")
    )
    per_key = attach(per_key, shares.groupBy(*keys).agg(F.sum("_t").alias("_tb")), keys, ["_tb"])

    act = actual.where(F.col("value").isNotNull()).groupBy(*by, value.alias("value")).agg(_count(weight).alias("_ca"))
    act = attach(act, act.groupBy(*by).agg(F.sum("_ca").alias("_na")), by, ["_na"], how="inner")
    a = F.col("_ca") / F.col("_na")
    matched = F.col("_e").isNotNull()
    e_or_eps = F.coalesce(F.col("_e"), F.lit(EPSILON))
    sums = (
        act.join(shares, [*keys, "value"], "left")
        .groupBy(*by)
        .agg(
            F.first("_na").alias("_na"),
            F.sum((e_or_eps - a) * F.log(e_or_eps / a)).alias("_sa"),
            F.sum(F.when(matched, F.col("_t")).otherwise(F.lit(0.0))).alias("_tm"),
            F.count(F.when(matched, 1)).alias("_nm"),
            F.count(F.when(~matched, 1)).alias("_nu"),
        )
    )
    frame = _frame(expected, actual, keys, groups)
    out = attach(attach(frame, sums, by, ["_na", "_sa", "_tm", "_nm", "_nu"]), per_key, keys, ["_ne", "_nb", "_tb"])
    n_e = F.coalesce("_ne", F.lit(0))
    n_a = F.coalesce("_na", F.lit(0))
    rest = F.when(F.coalesce("_nm", F.lit(0)) < F.coalesce("_nb", F.lit(0)), F.col("_tb") - F.coalesce("_tm", F.lit(0.0))).otherwise(F.lit(0.0))
    return out.select(
        *by,
        F.when((n_e > 0) & (n_a > 0), F.col("_sa") + rest).alias("psi"),
        (F.coalesce("_nb", F.lit(0)) + F.coalesce("_nu", F.lit(0))).cast("long").alias("n_categories"),
        n_e.cast("long").alias("n_expected"),
        n_a.cast("long").alias("n_actual"),
    )


# ---------------------------------------------------------------- two-sample KS


@F.pandas_udf(T.DoubleType())
def _ks_p(n1: pd.Series, n2: pd.Series, gap: pd.Series, d: pd.Series) -> pd.Series:
    return p_value_series(n1, n2, gap, d)


def _value_ranges(values: DataFrame, keys: list[str], rows: int, rows_per_task: int) -> DataFrame | None:
    """Per key, approximate quantile cuts that split the distinct values into ranges."""
    m = math.ceil(rows / rows_per_task)
    if m <= 1:
        return None
    probs = [i / m for i in range(1, m)]
    return values.groupBy(*keys).agg(F.percentile_approx("value", probs, 10_000).alias("_cuts"))


def ks_two_sample(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str] = (),
    groups: Sequence[str] = (),
    rows_per_task: int = KS_ROWS_PER_TASK,
    weight: str | None = None,
) -> DataFrame:
    """``keys..., groups..., d, p, n1, n2, method`` per comparison (n1 baseline, n2 actual)."""
    keys, groups = list(keys), list(groups)
    by = [*keys, *groups]
    spark = expected.sparkSession
    frame = _frame(expected, actual, keys, groups)
    v = F.col("value").cast("double")
    base = expected.where(finite(F.col("value"))).groupBy(*keys, v.alias("value")).agg(_count(weight).alias("_cb"))
    act = actual.where(finite(F.col("value"))).groupBy(*by, v.alias("value")).agg(_count(weight).alias("_ca"))
    n_base = base.groupBy(*keys).agg(F.sum("_cb").alias("n1"))
    n_act = act.groupBy(*by).agg(F.sum("_ca").alias("n2"))

    # Cut values into ranges when one window task would take too many distinct values.
    rows = base.count() + act.count()
    cuts = _value_ranges(base.select(*keys, "value").union(act.select(*keys, "value")), keys, rows, rows_per_task)
    ranged = cuts is not None
    rk = ["_r"] if ranged else []
    if ranged:
        rng = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("value")))
        base_b = attach(base, cuts, keys, ["_cuts"], how="inner").withColumn("_r", rng).drop("_cuts")
        act_b = attach(act, cuts, keys, ["_cuts"], how="inner").withColumn("_r", rng).drop("_cuts")
    else:
        base_b, act_b = base, act

    # Baseline running counts at each actual value: both sides in one value-ordered window
    # per (key, range).
    null_groups = [F.lit(None).cast(actual.schema[g].dataType).alias(g) for g in groups]
    union = base_b.select(*keys, *null_groups, "value", *rk, F.col("_cb"), F.lit(0).cast("long").alias("_ca")).unionByName(
        act_b.select(*by, "value", *rk, F.lit(0).cast("long").alias("_cb"), "_ca")
    )
    upto = Window.partitionBy(*keys, *rk).orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    at = Window.partitionBy(*keys, *rk, "value")
    with_base = union.select("*", F.sum("_cb").over(upto).alias("_ble"), F.sum("_cb").over(at).alias("_beq")).where(
        F.col("_ca") > 0
    )
    own = Window.partitionBy(*by, *rk).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    at_values = with_base.withColumn("_ale", F.sum("_ca").over(own))
    if ranged:
        # Offsets: baseline rows below each range per key (every range seen on either side
        # gets one, even when the baseline has no value inside it), and actual rows below
        # each range per comparison.
        below = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
        ranges = base_b.select(*keys, "_r").union(act_b.select(*keys, "_r")).distinct()
        base_off = ranges.join(base_b.groupBy(*keys, "_r").agg(F.sum("_cb").alias("_nr")), [*keys, "_r"], "left").select(
            *keys, "_r", F.coalesce(F.sum(F.coalesce("_nr", F.lit(0))).over(below), F.lit(0)).alias("_ob")
        )
        below_g = Window.partitionBy(*by).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
        act_off = act_b.groupBy(*by, "_r").agg(F.sum("_ca").alias("_nr")).select(
            *by, "_r", F.coalesce(F.sum("_nr").over(below_g), F.lit(0)).alias("_oa")
        )
        at_values = at_values.join(base_off, [*keys, "_r"]).join(act_off, [*by, "_r"])
    else:
        at_values = at_values.withColumn("_ob", F.lit(0)).withColumn("_oa", F.lit(0))
    at_values = attach(attach(at_values, n_base, keys, ["n1"], how="inner"), n_act, by, ["n2"], how="inner")
    b_le = F.col("_ble") + F.col("_ob")
    b_lt = b_le - F.col("_beq")
    a_le = F.col("_ale") + F.col("_oa")
    a_lt = a_le - F.col("_ca")
    dec = T.DecimalType(38, 0)
    gap_le = F.abs(b_le.cast(dec) * F.col("n2").cast(dec) - a_le.cast(dec) * F.col("n1").cast(dec))
    gap_lt = F.abs(b_lt.cast(dec) * F.col("n2").cast(dec) - a_lt.cast(dec) * F.col("n1").cast(dec))
    gaps = at_values.groupBy(*by).agg(F.max(F.greatest(gap_le, gap_lt)).alias("_gap"))

    # One row per comparison; spread them over tasks so that the p-value finishing step
    # (Python, per row) runs in parallel; round-robin, because a keyed repartition would be
    # satisfied by the join and then coalesced into one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = attach(attach(attach(frame, n_base, keys, ["n1"]), n_act, by, ["n2"]), gaps, by, ["_gap"])
    out = (
        out.withColumn("n1", F.coalesce("n1", F.lit(0)).cast("long"))
        .withColumn("n2", F.coalesce("n2", F.lit(0)).cast("long"))
        .repartition(parts)
    )
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    d = F.when(both, F.col("_gap").cast("double") / (F.col("n1").cast("double") * F.col("n2").cast("double")))
    small = (F.col("n1") <= EXACT_MAX_N) & (F.col("n2") <= EXACT_MAX_N)
    gap_long = F.when(both & small, F.col("_gap").cast("long"))
    return out.select(
        *by,
        d.alias("d"),
        F.when(both, _ks_p(F.col("n1"), F.col("n2"), gap_long, d)).alias("p"),
        "n1",
        "n2",
        F.when(both, F.when(small, F.lit("exact")).otherwise(F.lit("asymptotic"))).alias("method"),
    )
