"""Drift monitoring jobs: submitted requests against training reviews, and over time.

Features are put in long form, one ``(feature, value)`` row per input row and feature,
so a single pass computes PSI and KS for every feature at once, each feature being its
own comparison key. Baselines (edges, shares, counts) are small per-key tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwatch.functions.dates import utc_day
from textwatch.functions.ks import asymptotic_p
from textwatch.functions.text import hotel_key
from textwatch.operators import baseline as frozen, drift
from textwatch.operators.joins import attach
from textwatch.session import work_dir
from textwatch.sources.tables import read_table, table_stamp

NUMERIC_FEATURES = ("text_length", "rating", "nightly_rate")
CATEGORICAL_FEATURES = ("channel",)
DRIFT_COLUMNS = ("psi", "n_baseline", "n_day", "n_out_of_range", "ks_d", "ks_p", "ks_method")
RATING_EDGES = (0.5, 1.5, 2.5, 3.5, 4.5, 5.5)


def _reviews(spark, d):
    return read_table(spark, d, "reviews")


def _requests(spark, d):
    return read_table(spark, d, "requests")


def counted(df: DataFrame) -> DataFrame:
    """The different rows of ``df`` with their number ``n``, stored once in the shared folder.

    All comparisons of a job read these counts. The rows themselves are read once, and are
    counted before anything is shuffled, so a feature or hotel with most rows is no hot key.
    """
    work_dir(df.sparkSession)
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("value"))


def _numeric_long(df: DataFrame, *keep: str) -> DataFrame:
    """``keep..., feature, value`` for the numeric features of a review-like table."""
    features = F.array(
        F.struct(F.lit("text_length").alias("feature"), F.length("text").cast("double").alias("value")),
        F.struct(F.lit("rating").alias("feature"), F.col("rating").cast("double").alias("value")),
        F.struct(F.lit("nightly_rate").alias("feature"), F.col("nightly_rate").cast("double").alias("value")),
    )
    return df.select(*keep, F.inline(features))


# ---------------------------------------------------------------- reviews vs requests


def baseline_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of review nightly rates, counted for reviews and requests."""
    bins, _, _ = drift.histogram(_values(_reviews(spark, data_dir), "nightly_rate"), _values(_requests(spark, data_dir), "nightly_rate"), 10)
    return bins.orderBy("bin")


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each exact hotel value among reviews and among requests."""
    return drift.category_shares(_values(_reviews(spark, data_dir), "hotel"), _values(_requests(spark, data_dir), "hotel"))


def psi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of request nightly rates against review nightly rates (10 baseline bins)."""
    return drift.psi_numeric(_values(_reviews(spark, data_dir), "nightly_rate"), _values(_requests(spark, data_dir), "nightly_rate"), 10).select(
        "psi", "n_expected", "n_actual", "n_out_of_range"
    )


def psi_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the request hotel mix against the review hotel mix."""
    return drift.psi_categorical(_values(_reviews(spark, data_dir), "hotel"), _values(_requests(spark, data_dir), "hotel"))


def psi_fixed_edges(spark: SparkSession, data_dir: str, edges=RATING_EDGES) -> DataFrame:
    """PSI of request ratings against review ratings on caller-given bin edges."""
    return drift.psi_numeric(_values(_reviews(spark, data_dir), "rating"), _values(_requests(spark, data_dir), "rating"), list(edges)).select(
        "psi", "n_expected", "n_actual"
    )


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS test of request ratings against review ratings."""
    return drift.ks_two_sample(_values(_reviews(spark, data_dir), "rating"), _values(_requests(spark, data_dir), "rating"))


def ks_approx_from_quantiles(expected: DataFrame, actual: DataFrame, n_quantiles: int = 2000, accuracy: int = 100_000):
    """Approximate KS statistic from bounded quantile summaries of each side.

    Each side is summarised by ``n_quantiles`` approximate quantiles (rank error about
    1/accuracy); both CDFs are then compared at every summary point. The error of ``d`` is
    at most about ``2 * (1 / n_quantiles + 1 / accuracy)``. Returns (d, n1, n2).
    """
    probs = [i / n_quantiles for i in range(1, n_quantiles + 1)]

    def summary(df):
        row = df.where(drift.finite(F.col("value"))).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx(F.col("value").cast("double"), probs, accuracy).alias("q")
        ).first()
        return row["n"], np.asarray(row["q"] or [], dtype=float)

    n1, q1 = summary(expected)
    n2, q2 = summary(actual)
    if n1 == 0 or n2 == 0:
        return None, n1, n2
    p = np.asarray(probs)
    points = np.union1d(q1, q2)

    def cdf(q, x, side):
        # Share of the sample <= x (or < x), read off the quantile summary.
        idx = np.searchsorted(q, x, side=side)
        return np.where(idx > 0, p[np.maximum(idx - 1, 0)], 0.0)

    gaps = np.maximum(
        np.abs(cdf(q1, points, "right") - cdf(q2, points, "right")),
        np.abs(cdf(q1, points, "left") - cdf(q2, points, "left")),
    )
    return float(gaps.max()), n1, n2


def ks_two_sample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate KS of request against review nightly rates from quantile summaries."""
    d, n1, n2 = ks_approx_from_quantiles(_values(_reviews(spark, data_dir), "nightly_rate"), _values(_requests(spark, data_dir), "nightly_rate"))
    p = None if d is None else asymptotic_p(n1, n2, d)
    return spark.createDataFrame([(d, p, n1, n2)], "d double, p double, n1 bigint, n2 bigint")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature: PSI for all, KS for numeric ones, requests against reviews."""
    rev, req = _reviews(spark, data_dir), _requests(spark, data_dir)
    exp_num, act_num = counted(_numeric_long(rev)), counted(_numeric_long(req))
    psi = drift.psi_numeric(exp_num, act_num, 10, keys=["feature"], weight="n")
    ks = drift.ks_two_sample(exp_num, act_num, keys=["feature"], weight="n")
    numeric = psi.join(ks, "feature").select(
        "feature",
        F.lit("numeric").alias("kind"),
        "psi",
        "n_expected",
        "n_actual",
        "n_out_of_range",
        F.col("d").alias("ks_d"),
        F.col("p").alias("ks_p"),
        F.col("method").alias("ks_method"),
    )
    hotel = drift.psi_categorical(rev.select(hotel_key("hotel").alias("value")), req.select(hotel_key("hotel").alias("value"))).select(
        F.lit("hotel").alias("feature"),
        F.lit("categorical").alias("kind"),
        "psi",
        "n_expected",
        "n_actual",
        F.lit(0).cast("long").alias("n_out_of_range"),
        F.lit(None).cast("double").alias("ks_d"),
        F.lit(None).cast("double").alias("ks_p"),
        F.lit(None).cast("string").alias("ks_method"),
    )
    return numeric.unionByName(hotel).orderBy("feature")


def rating_drift_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: PSI (10 bins of that hotel's review ratings) and KS of request ratings."""
    def ratings(df):
        return df.where(F.col("hotel").isNotNull() & F.col("rating").isNotNull()).select(
            hotel_key("hotel").alias("hotel"), F.col("rating").cast("double").alias("value")
        )

    exp, act = counted(ratings(_reviews(spark, data_dir))), counted(ratings(_requests(spark, data_dir)))
    psi = drift.psi_numeric(exp, act, 10, keys=["hotel"], weight="n")
    ks = drift.ks_two_sample(exp, act, keys=["hotel"], weight="n")
    return psi.join(ks, "hotel").select(
        "hotel", "psi", "n_expected", "n_actual", "n_out_of_range",
        F.col("d").alias("ks_d"), F.col("p").alias("ks_p"), F.col("method").alias("ks_method"),
    ).orderBy("hotel")


# ---------------------------------------------------------------- over time


def daily_drift(rows: DataFrame, day_col: str, first: dt.date, last: dt.date, numeric: tuple[str, ...]) -> DataFrame:
    """Per (day, feature): PSI and KS of each day's values against the days from first to last.

    ``rows`` holds one column per feature. The baseline is frozen from the stored daily counts.
    """
    work_dir(rows.sparkSession)
    counts = frozen.count_features(frozen.feature_rows(rows, numeric, (), day_col), day_col).checkpoint(eager=True)
    in_days = counts.where(F.col(day_col).between(F.lit(first), F.lit(last)))
    baseline = frozen.freeze(in_days, numeric).checkpoint(eager=True)
    return frozen.drift_from_baseline(baseline, counts, day_col).select(day_col, "feature", *DRIFT_COLUMNS)


def request_features(df: DataFrame) -> DataFrame:
    """The monitored request features, plus the UTC arrival day."""
    return df.select(
        utc_day("received_at").alias("day"),
        F.length("text").alias("text_length"),
        "rating",
        "nightly_rate",
        "channel",
    )


BASELINE_FIRST_DAY = dt.date(2026, 7, 1)
BASELINE_LAST_DAY = dt.date(2026, 7, 7)


def baseline_root(spark: SparkSession, data_dir: str) -> str:
    """Where the baseline of a requests table is stored; another folder once the table changes."""
    stamp = hashlib.sha256(repr(table_stamp(spark, data_dir, "requests")).encode()).hexdigest()
    return f"{work_dir(spark)}/textwatch/drift_baseline/{stamp}"


def _freeze(spark: SparkSession, data_dir: str, root: str, first: dt.date, last: dt.date) -> DataFrame:
    rows = request_features(_requests(spark, data_dir)).where(F.col("day").between(F.lit(first), F.lit(last)))
    counts = frozen.count_features(frozen.feature_rows(rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES))
    frozen.store(frozen.freeze(counts, NUMERIC_FEATURES), root)
    return frozen.load(spark, root)


def freeze_drift_baseline(spark: SparkSession, data_dir: str, root: str | None = None, first=BASELINE_FIRST_DAY, last=BASELINE_LAST_DAY) -> DataFrame:
    """Store edges, shares and value counts of the first week's requests in place of an earlier baseline.

    Returns the bins of every monitored feature.
    """
    return frozen.bins_of(_freeze(spark, data_dir, root or baseline_root(spark, data_dir), first, last)).orderBy("feature", "bin")


def stored_baseline(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored baseline; the first check of a table freezes it."""
    root = root or baseline_root(spark, data_dir)
    found = frozen.load(spark, root)
    return _freeze(spark, data_dir, root, BASELINE_FIRST_DAY, BASELINE_LAST_DAY) if found is None else found


def drift_check_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per arrival day and feature: PSI and KS against the stored baseline."""
    baseline = stored_baseline(spark, data_dir, root)
    rows = frozen.feature_rows(request_features(_requests(spark, data_dir)), NUMERIC_FEATURES, CATEGORICAL_FEATURES, "day")
    counts = frozen.count_features(rows, "day").checkpoint(eager=True)
    return frozen.drift_from_baseline(baseline, counts, "day").select("day", "feature", *DRIFT_COLUMNS).orderBy("day", "feature")


def channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival month: categorical PSI of the channel mix against July 2026."""
    req = _requests(spark, data_dir).select(F.trunc(utc_day("received_at"), "month").alias("month"), "channel")
    baseline = req.where(F.col("month") == F.lit(dt.date(2026, 7, 1))).select(F.col("channel").alias("value"))
    psi = drift.psi_categorical(baseline, req.select("month", F.col("channel").alias("value")), groups=["month"])
    n = req.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    return n.join(psi, "month").select("month", "n", "psi").orderBy("month")


# ---------------------------------------------------------------- shared events table

EVENTS_SPLIT = dt.datetime(2024, 1, 16)


def _events(spark, d):
    return read_table(spark, d, "events")


def _before(col: str, when: dt.datetime):
    return F.col(col) < F.lit(when.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def events_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and KS of event values from 2024-01-16 on against the values before."""
    ev = _events(spark, data_dir)
    exp = counted(ev.where(_before("ts", EVENTS_SPLIT)).select("value"))
    act = counted(ev.where(~_before("ts", EVENTS_SPLIT)).select("value"))
    psi = drift.psi_numeric(exp, act, 10, weight="n")
    ks = drift.ks_two_sample(exp, act, weight="n")
    return attach(psi, ks, [], ["d", "p", "method"]).select(
        "psi", "n_expected", "n_actual", "n_out_of_range", F.col("d").alias("ks_d"), F.col("p").alias("ks_p"), F.col("method").alias("ks_method")
    )


def events_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical PSI of event types from 2024-01-16 on against the types before."""
    ev = _events(spark, data_dir)
    exp = ev.where(_before("ts", EVENTS_SPLIT)).select(F.col("event_type").alias("value"))
    act = ev.where(~_before("ts", EVENTS_SPLIT)).select(F.col("event_type").alias("value"))
    return drift.psi_categorical(exp, act)


def events_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: PSI and KS of event values against the first week (2024-01-01 to 07)."""
    ev = _events(spark, data_dir).select(F.to_date("ts").alias("day"), "value")
    return daily_drift(ev, "day", dt.date(2024, 1, 1), dt.date(2024, 1, 7), ("value",)).drop("feature").orderBy("day")


# ---------------------------------------------------------------- reference SQL
#
# Plain-SQL restatements of some jobs, over views named like the tables, used to test
# the Spark jobs against an independent engine.


def _psi_numeric_sql(exp_sql: str, act_sql: str, edges_sql: str | None = None, k: int = 10) -> str:
    ranges = (
        edges_sql
        or f"""SELECT i, CASE WHEN i = {k} THEN hi ELSE lo + i * ((hi - lo) / {float(k)}) END AS edge
  FROM (SELECT CASE WHEN count(*) = 0 THEN 0.0 WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN count(*) = 0 THEN 1.0 WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM e) r, range(0, {k + 1}) t(i)"""
    )
    return f"""
WITH e AS ({exp_sql}), a AS ({act_sql}),
edges AS ({ranges}),
lim AS (SELECT min(edge) AS lo, max(edge) AS hi, max(i) AS k FROM edges),
eb AS (SELECT 1 + (SELECT count(*) FROM edges, lim WHERE i BETWEEN 1 AND lim.k - 1 AND edge <= v) AS bin
       FROM e, lim WHERE v >= lim.lo AND v <= lim.hi),
ab AS (SELECT 1 + (SELECT count(*) FROM edges, lim WHERE i BETWEEN 1 AND lim.k - 1 AND edge <= v) AS bin
       FROM a, lim WHERE v >= lim.lo AND v <= lim.hi),
bins AS (SELECT i AS bin FROM edges, lim WHERE i BETWEEN 1 AND lim.k),
cnt AS (SELECT bins.bin,
               (SELECT count(*) FROM eb WHERE eb.bin = bins.bin) AS ne,
               (SELECT count(*) FROM ab WHERE ab.bin = bins.bin) AS na
        FROM bins),
tot AS (SELECT sum(ne) AS te, sum(na) AS ta FROM cnt),
sh AS (SELECT CASE WHEN ne = 0 THEN 1e-8 ELSE ne / te END AS se,
              CASE WHEN na = 0 THEN 1e-8 ELSE na / ta END AS sa FROM cnt, tot)
SELECT CASE WHEN (SELECT te FROM tot) > 0 AND (SELECT ta FROM tot) > 0
            THEN (SELECT sum((se - sa) * ln(se / sa)) FROM sh) END AS psi,
       CAST((SELECT te FROM tot) AS BIGINT) AS n_expected,
       CAST((SELECT ta FROM tot) AS BIGINT) AS n_actual"""


def _finite_sql(table: str, col: str, where: str = "TRUE") -> str:
    return f"SELECT CAST({col} AS DOUBLE) AS v FROM {table} WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE)) AND NOT isinf(CAST({col} AS DOUBLE)) AND {where}"


PSI_NUMERIC_SQL = f"""
SELECT p.psi, p.n_expected, p.n_actual,
       CAST((SELECT count(*) FROM ({_finite_sql('requests', 'nightly_rate')}) a
             WHERE v < (SELECT min(v) FROM ({_finite_sql('reviews', 'nightly_rate')}))
                OR v > (SELECT max(v) FROM ({_finite_sql('reviews', 'nightly_rate')}))) AS BIGINT) AS n_out_of_range
FROM ({_psi_numeric_sql(_finite_sql('reviews', 'nightly_rate'), _finite_sql('requests', 'nightly_rate'))}) p
"""

PSI_FIXED_EDGES_SQL = _psi_numeric_sql(
    _finite_sql("reviews", "rating"),
    _finite_sql("requests", "rating"),
    "SELECT i, edge FROM (VALUES (0, 0.5), (1, 1.5), (2, 2.5), (3, 3.5), (4, 4.5), (5, 5.5)) t(i, edge)",
)

BASELINE_HISTOGRAM_SQL = f"""
WITH e AS ({_finite_sql('reviews', 'nightly_rate')}), a AS ({_finite_sql('requests', 'nightly_rate')}),
r AS (SELECT CASE WHEN count(*) = 0 THEN 0.0 WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN count(*) = 0 THEN 1.0 WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM e),
edges AS (SELECT i, CASE WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10.0) END AS edge FROM r, range(0, 11) t(i)),
binned_e AS (SELECT 1 + (SELECT count(*) FROM edges WHERE i BETWEEN 1 AND 9 AND edge <= v) AS bin FROM e, r WHERE v >= lo AND v <= hi),
binned_a AS (SELECT 1 + (SELECT count(*) FROM edges WHERE i BETWEEN 1 AND 9 AND edge <= v) AS bin FROM a, r WHERE v >= lo AND v <= hi)
SELECT CAST(l.i + 1 AS INTEGER) AS bin, l.edge AS lower, u.edge AS upper,
       CAST((SELECT count(*) FROM binned_e b WHERE b.bin = l.i + 1) AS BIGINT) AS n_expected,
       CAST((SELECT count(*) FROM binned_a b WHERE b.bin = l.i + 1) AS BIGINT) AS n_actual
FROM edges l JOIN edges u ON u.i = l.i + 1
ORDER BY bin
"""

CATEGORY_SHARES_SQL = """
WITH e AS (SELECT hotel AS value, count(*) AS n FROM reviews WHERE hotel IS NOT NULL GROUP BY hotel),
a AS (SELECT hotel AS value, count(*) AS n FROM requests WHERE hotel IS NOT NULL GROUP BY hotel)
SELECT coalesce(e.value, a.value) AS value,
       coalesce(e.n / (SELECT sum(n) FROM e), 0.0) AS share_expected,
       coalesce(a.n / (SELECT sum(n) FROM a), 0.0) AS share_actual
FROM e FULL OUTER JOIN a ON e.value = a.value
"""


def _psi_categorical_sql(exp_sql: str, act_sql: str) -> str:
    return f"""
WITH e AS (SELECT value, count(*) AS n FROM ({exp_sql}) WHERE value IS NOT NULL GROUP BY value),
a AS (SELECT value, count(*) AS n FROM ({act_sql}) WHERE value IS NOT NULL GROUP BY value),
te AS (SELECT sum(n) AS t FROM e), ta AS (SELECT sum(n) AS t FROM a),
u AS (SELECT coalesce(e.n, 0) / (SELECT t FROM te) AS se, coalesce(a.n, 0) / (SELECT t FROM ta) AS sa
      FROM e FULL OUTER JOIN a ON e.value = a.value),
z AS (SELECT CASE WHEN se = 0 THEN 1e-8 ELSE se END AS se, CASE WHEN sa = 0 THEN 1e-8 ELSE sa END AS sa FROM u)
SELECT CASE WHEN coalesce((SELECT t FROM te), 0) > 0 AND coalesce((SELECT t FROM ta), 0) > 0
            THEN (SELECT sum((se - sa) * ln(se / sa)) FROM z) END AS psi,
       CAST((SELECT count(*) FROM u) AS BIGINT) AS n_categories,
       CAST(coalesce((SELECT t FROM te), 0) AS BIGINT) AS n_expected,
       CAST(coalesce((SELECT t FROM ta), 0) AS BIGINT) AS n_actual"""


PSI_CATEGORICAL_SQL = _psi_categorical_sql("SELECT hotel AS value FROM reviews", "SELECT hotel AS value FROM requests")

EVENTS_TYPE_DRIFT_SQL = _psi_categorical_sql(
    "SELECT event_type AS value FROM events WHERE ts < TIMESTAMP '2024-01-16 00:00:00'",
    "SELECT event_type AS value FROM events WHERE ts >= TIMESTAMP '2024-01-16 00:00:00'",
)

CHANNEL_DRIFT_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, channel FROM requests),
e AS (SELECT channel AS value, count(*) AS n FROM r WHERE month = DATE '2026-07-01' AND channel IS NOT NULL GROUP BY channel),
months AS (SELECT month, count(*) AS n FROM r GROUP BY month),
a AS (SELECT month, channel AS value, count(*) AS n FROM r WHERE channel IS NOT NULL GROUP BY month, channel),
grid AS (SELECT m.month, v.value FROM months m, (SELECT value FROM e UNION SELECT value FROM a) v),
cells AS (SELECT g.month, g.value, coalesce(e.n, 0) AS ne, coalesce(a.n, 0) AS na
          FROM grid g LEFT JOIN e ON e.value = g.value LEFT JOIN a ON a.month = g.month AND a.value = g.value),
present AS (SELECT month, value FROM cells WHERE ne > 0 OR na > 0),
tot AS (SELECT month, sum(ne) AS te, sum(na) AS ta FROM cells GROUP BY month),
sh AS (SELECT c.month, CASE WHEN c.ne = 0 THEN 1e-8 ELSE c.ne / t.te END AS se, CASE WHEN c.na = 0 THEN 1e-8 ELSE c.na / t.ta END AS sa
       FROM cells c JOIN tot t USING (month) JOIN present p ON p.month = c.month AND p.value = c.value)
SELECT m.month, CAST(m.n AS BIGINT) AS n,
       CASE WHEN t.te > 0 AND t.ta > 0 THEN (SELECT sum((se - sa) * ln(se / sa)) FROM sh WHERE sh.month = m.month) END AS psi
FROM months m JOIN tot t USING (month)
ORDER BY month
"""
