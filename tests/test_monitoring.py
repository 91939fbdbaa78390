"""Drift jobs against plain NumPy versions of PSI and the KS statistic."""

import datetime as dt
import math

import numpy as np
import pytest

from textwatch.operators import baseline as frozen
from textwatch.plans import monitoring
from textwatch.sources.tables import read_table


def finite(values):
    values = np.asarray(values, dtype=float)
    return values[np.isfinite(values)]


def psi(expected, actual):
    low, high = expected.min(), expected.max()
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = np.append(low + np.arange(10) * ((high - low) / 10), high)
    shares = [np.histogram(side, edges)[0] for side in (expected, actual)]
    e, a = (np.where(n == 0, 1e-8, n / max(n.sum(), 1)) for n in shares)
    return float(((e - a) * np.log(e / a)).sum())


def ks(expected, actual):
    points = np.union1d(expected, actual)
    below = [np.searchsorted(np.sort(side), points, side="right") / len(side) for side in (expected, actual)]
    return float(np.abs(below[0] - below[1]).max())


def test_drift_report(spark, small_dir):
    reviews, requests = (read_table(spark, small_dir, t).toPandas() for t in ("reviews", "requests"))
    rows = {r["feature"]: r for r in monitoring.drift_report(spark, small_dir).collect()}
    assert set(rows) == {"text_length", "rating", "nightly_rate", "hotel"}
    for feature in ("rating", "nightly_rate"):
        expected, actual = finite(reviews[feature]), finite(requests[feature])
        assert rows[feature]["psi"] == pytest.approx(psi(expected, actual), rel=1e-9)
        assert rows[feature]["ks_d"] == pytest.approx(ks(expected, actual), rel=1e-9)


def test_rating_drift_by_hotel(spark, small_dir):
    sides = [read_table(spark, small_dir, t).select("hotel", "rating").dropna().toPandas() for t in ("reviews", "requests")]
    for side in sides:
        side["hotel"] = side["hotel"].str.strip().str.lower().str.replace("_", "-")
    rows = {r["hotel"]: r for r in monitoring.rating_drift_by_hotel(spark, small_dir).collect()}
    assert set(rows) == set(sides[0]["hotel"]) | set(sides[1]["hotel"])
    for hotel, row in rows.items():
        expected, actual = (finite(side.loc[side["hotel"] == hotel, "rating"]) for side in sides)
        if len(expected) and len(actual):
            assert row["ks_d"] == pytest.approx(ks(expected, actual), rel=1e-9)
        else:
            assert row["ks_d"] is None and row["psi"] is None


def test_events_drift(spark, small_dir):
    events = read_table(spark, small_dir, "events").select("ts", "value").toPandas()
    late = events["ts"] >= "2024-01-16"
    row = monitoring.events_value_drift(spark, small_dir).first()
    expected, actual = finite(events["value"][~late]), finite(events["value"][late])
    assert row["psi"] == pytest.approx(psi(expected, actual), rel=1e-9)
    assert row["ks_d"] == pytest.approx(ks(expected, actual), rel=1e-9)

    day = events["ts"].dt.date
    baseline = finite(events["value"][(day >= dt.date(2024, 1, 1)) & (day <= dt.date(2024, 1, 7))])
    rows = monitoring.events_daily_drift(spark, small_dir).collect()
    assert {r["day"] for r in rows} == set(day)
    for row in rows:
        values = finite(events["value"][day == row["day"]])
        assert row["n_day"] + row["n_out_of_range"] == len(values)
        assert row["psi"] == pytest.approx(psi(baseline, values), rel=1e-9)
        assert row["ks_d"] == pytest.approx(ks(baseline, values), rel=1e-9)


def first_week(spark, folder):
    requests = read_table(spark, folder, "requests").toPandas()
    days = requests["received_at"].dt.date
    requests["text_length"] = requests["text"].str.len()
    return requests[(days >= dt.date(2026, 7, 1)) & (days <= dt.date(2026, 7, 7))], requests, days


def test_frozen_baseline_equals_numpy(spark, small_dir, tmp_path):
    week, _, _ = first_week(spark, small_dir)
    rows = monitoring.freeze_drift_baseline(spark, small_dir, str(tmp_path)).collect()
    for feature in monitoring.NUMERIC_FEATURES:
        values, found = finite(week[feature]), [r for r in rows if r["feature"] == feature]
        low, high = values.min(), values.max()
        edges = np.append(low + np.arange(10) * ((high - low) / 10), high)
        assert [r["bin"] for r in found] == list(range(1, 11))
        assert [r["lower"] for r in found] + [found[-1]["upper"]] == pytest.approx(edges.tolist(), rel=1e-12)
        assert [r["n"] for r in found] == np.histogram(values, edges)[0].tolist()
        assert sum(r["share"] for r in found) == pytest.approx(1)
    channels = week["channel"].value_counts()
    found = [(r["bin"], r["category"], r["n"], r["share"]) for r in rows if r["feature"] == "channel"]
    assert found == [(k + 1, c, channels[c], channels[c] / channels.sum()) for k, c in enumerate(sorted(channels.index))]
    values = frozen.load(spark, str(tmp_path)).where("part = 'values' and feature = 'rating'").collect()
    assert {r["value"]: r["n"] for r in values} == week["rating"].value_counts().to_dict()


def test_daily_check_reads_the_stored_baseline(spark, small_dir, tmp_path):
    week, requests, days = first_week(spark, small_dir)
    for r in monitoring.drift_check_daily(spark, small_dir, str(tmp_path)).where("feature = 'nightly_rate'").collect():
        actual = finite(requests.loc[days == r["day"], "nightly_rate"])
        assert r["psi"] == pytest.approx(psi(finite(week["nightly_rate"]), actual), rel=1e-9)
        assert r["ks_d"] == pytest.approx(ks(finite(week["nightly_rate"]), actual), rel=1e-9)
    # Another baseline takes the place of the first, and the next check compares with it.
    monitoring.freeze_drift_baseline(spark, small_dir, str(tmp_path), dt.date(2026, 8, 1), dt.date(2026, 8, 7))
    august = int(((days >= dt.date(2026, 8, 1)) & (days <= dt.date(2026, 8, 7))).sum())
    again = monitoring.drift_check_daily(spark, small_dir, str(tmp_path)).where("feature = 'channel'").collect()
    assert {r["n_baseline"] for r in again} == {august} and len(again) == days.nunique()


def test_odd_baselines(spark, tmp_path):
    rows = spark.createDataFrame([("d", 1.5, None), ("d", 1.5, "a"), ("d", math.nan, None)], "day string, x double, c string")
    counted = frozen.count_features(frozen.feature_rows(rows, ("x",), ("c",), "day"), "day")
    for baseline, usable in ((counted, True), (counted.limit(0), False)):
        frozen.store(frozen.freeze(baseline, ("x",), k=2), str(tmp_path))
        stored = frozen.load(spark, str(tmp_path))
        bins = [tuple(r)[1:4] + (r["n"], r["share"]) for r in frozen.bins_of(stored).where("feature = 'x'").orderBy("bin").collect()]
        assert bins == ([(1, 1.0, 1.5, 0, 0.0), (2, 1.5, 2.0, 2, 1.0)] if usable else [(1, 0.0, 0.5, 0, None), (2, 0.5, 1.0, 0, None)])
        found = {r["feature"]: r for r in frozen.drift_from_baseline(stored, counted, "day").collect()}
        assert [found[f]["psi"] for f in "xc"] == ([0, 0] if usable else [None, None])
        assert found["x"]["n_day"] + found["x"]["n_out_of_range"] == 2 and found["c"]["n_day"] == 1
