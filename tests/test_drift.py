import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from textwatch.functions.ks import asymptotic_p, exact_p
from textwatch.operators import drift


def values(spark, xs, kind="double"):
    cast = float if kind == "double" else str
    return spark.createDataFrame([(None if x is None else cast(x),) for x in xs], f"value {kind}")


@pytest.mark.parametrize(
    "expected,actual,psi",
    [
        ([0, 1, 2, 3], [0, 1, 2, 3], 0.0),
        ([0, 1, 2, 3], [0, 0, 1, 3], 0.274653),
        ([0, 1, 2, 3], [0, 0, 1, 3, 99], 0.274653),
        ([0, 1, 2, 3], [0, 1], 9.210340),
        ([0, 1, 2, 3], [50, 60], None),
        ([5, 5], [4.6, 5], 9.210340),
    ],
)
def test_psi_numeric_examples(spark, expected, actual, psi):
    row = drift.psi_numeric(values(spark, expected), values(spark, actual), 2).first()
    if psi is None:
        assert row["psi"] is None
    else:
        assert row["psi"] == pytest.approx(psi, abs=1e-6)


def test_psi_categorical_example(spark):
    row = drift.psi_categorical(values(spark, ["a", "b"], "string"), values(spark, ["a", "c"], "string")).first()
    assert row["psi"] == pytest.approx(17.727533, abs=1e-6)
    assert row["n_categories"] == 3


def test_bins_follow_the_computed_edges(spark):
    xs = [i / 10 for i in range(11)]
    bins, _, _ = drift.histogram(values(spark, xs), values(spark, xs), 10)
    got = [r["n_expected"] for r in bins.orderBy("bin").collect()]
    assert got == [1, 1, 2, 0, 1, 2, 1, 0, 1, 2]
    assert got == list(np.histogram(xs, bins=10)[0])


def test_histogram_matches_numpy(spark):
    rng = random.Random(3)
    e = [rng.gauss(100, 20) for _ in range(500)] + [float("nan"), None]
    a = [rng.gauss(110, 25) for _ in range(400)] + [float("inf")]
    bins, frame, _ = drift.histogram(values(spark, e), values(spark, a), 10)
    got = bins.orderBy("bin").collect()
    finite_e = [x for x in e if x is not None and np.isfinite(x)]
    finite_a = np.array([x for x in a if np.isfinite(x)])
    counts_e, edges = np.histogram(finite_e, bins=10)
    counts_a, _ = np.histogram(finite_a, bins=edges)
    assert [r["n_expected"] for r in got] == list(counts_e)
    assert [r["n_actual"] for r in got] == list(counts_a)
    assert [r["lower"] for r in got] == list(edges[:-1])
    out = ((finite_a < edges[0]) | (finite_a > edges[-1])).sum()
    assert frame.first()["n_out_of_range"] == out


def _brute_ks(a, b):
    grid = sorted(set(a) | set(b))
    d = max(abs(Fraction(sum(x <= t for x in a), len(a)) - Fraction(sum(x <= t for x in b), len(b))) for t in grid)
    return d


@pytest.mark.parametrize(
    "a,b,d,p",
    [
        ([1, 2, 3], [4, 5, 6], 1.0, 0.1),
        ([1, 2], [3, 4, 5], 1.0, 0.2),
        ([1, 2, 3, 4], [3, 4, 5, 6], 0.5, 0.771429),
        ([1, 1, 2], [1, 2, 2], 1 / 3, 1.0),
    ],
)
def test_ks_examples(spark, a, b, d, p):
    row = drift.ks_two_sample(values(spark, a), values(spark, b)).first()
    assert row["d"] == pytest.approx(d, abs=1e-9)
    assert row["p"] == pytest.approx(p, abs=1e-6)
    assert row["method"] == "exact"
    swapped = drift.ks_two_sample(values(spark, b), values(spark, a)).first()
    assert swapped["d"] == row["d"] and swapped["p"] == pytest.approx(row["p"], abs=1e-12)


def test_ks_non_numeric_or_empty(spark):
    row = drift.ks_two_sample(values(spark, [1.0, 2.0]), values(spark, [None], "double")).first()
    assert row["d"] is None and row["p"] is None and row["n1"] == 2 and row["n2"] == 0


def test_exact_p_against_enumeration():
    rng = random.Random(5)
    for _ in range(6):
        n1, n2 = rng.randint(1, 6), rng.randint(1, 6)
        pool = list(range(n1 + n2))
        a = sorted(rng.sample(pool, n1))
        b = [x for x in pool if x not in a]
        d = _brute_ks(a, b)
        hits = total = 0
        for pick in itertools.combinations(pool, n1):
            rest = [x for x in pool if x not in pick]
            total += 1
            hits += _brute_ks(list(pick), rest) >= d
        gap = int(d * n1 * n2)
        assert exact_p(n1, n2, gap) == pytest.approx(hits / total, abs=1e-12)


def test_asymptotic_series():
    assert asymptotic_p(20000, 30000, 0.0) == 1.0
    n = round(20000 * 30000 / 50000)
    x = 0.02
    series = 2 * sum((-1) ** (j - 1) * np.exp(-2 * j * j * n * x * x) for j in range(1, 200))
    assert asymptotic_p(20000, 30000, x) == pytest.approx(series, rel=1e-12)


def test_grouped_ks_with_value_ranges_matches_brute_force(spark):
    rng = random.Random(11)
    base = [(g, float(rng.randint(0, 40))) for g in ("a", "b") for _ in range(120)]
    act = [(g, day, float(rng.randint(5, 45))) for g in ("a", "b") for day in (1, 2, 3) for _ in range(rng.randint(1, 30))]
    e = spark.createDataFrame(base, "g string, value double")
    a = spark.createDataFrame(act, "g string, day int, value double")
    plain = {(r["g"], r["day"]): r for r in drift.ks_two_sample(e, a, keys=["g"], groups=["day"]).collect()}
    cut = {(r["g"], r["day"]): r for r in drift.ks_two_sample(e, a, keys=["g"], groups=["day"], rows_per_task=10).collect()}
    for key, r in plain.items():
        xs = [v for g, v in base if g == key[0]]
        ys = [v for g, d, v in act if (g, d) == key]
        assert r["d"] == pytest.approx(float(_brute_ks(xs, ys)), abs=1e-12)
        assert cut[key]["d"] == r["d"]
        assert cut[key]["p"] == pytest.approx(r["p"], abs=1e-12)


def test_weighted_inputs_equal_raw_rows(spark):
    raw_e = values(spark, [1.0, 1.0, 2.0, 3.0, 3.0, 3.0])
    raw_a = spark.createDataFrame([(d, float(v)) for d, v in [(1, 1), (1, 2), (1, 2), (2, 3), (2, 4)]], "day int, value double")
    w_e = raw_e.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    w_a = raw_a.groupBy("day", "value").agg(F.count(F.lit(1)).alias("n"))
    for op in (drift.psi_numeric, drift.ks_two_sample):
        a = sorted(op(raw_e, raw_a, groups=["day"]).collect())
        b = sorted(op(w_e, w_a, groups=["day"], weight="n").collect())
        assert a == b


def test_category_shares_sum_to_one(spark):
    e = values(spark, ["x", "y", "y", None], "string")
    a = values(spark, ["y", "z"], "string")
    rows = drift.category_shares(e, a).collect()
    assert sum(r["share_expected"] for r in rows) == pytest.approx(1.0)
    assert sum(r["share_actual"] for r in rows) == pytest.approx(1.0)
    assert {r["value"] for r in rows} == {"x", "y", "z"}


def test_ks_has_a_p_value_beyond_the_exact_sizes(spark):
    from textwatch.operators.drift import ks_two_sample

    base = spark.range(10_001).selectExpr("CAST(id AS DOUBLE) AS value")
    other = spark.range(500).selectExpr("CAST(id * 20 + 300 AS DOUBLE) AS value")
    row = ks_two_sample(base, other).first()
    assert row["method"] == "asymptotic" and 0 < row["p"] <= 1


def test_limiting_series_is_one_for_tiny_gaps():
    from textwatch.functions.ks import asymptotic_p

    assert asymptotic_p(10**9, 10**9, 1e-9) == 1.0
    # Both forms of the series agree where they meet.
    assert abs(asymptotic_p(2 * 10**6, 2 * 10**6, 0.00070710) - asymptotic_p(2 * 10**6, 2 * 10**6, 0.00070711)) < 1e-4
