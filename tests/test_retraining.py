"""Retraining, holdouts by source, the moderation queue and weekly vocabularies, against plain Python."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from textwatch.operators import features as feat
from textwatch.plans import  reviews
from textwatch.sources.tables import read_table


def scores(pairs):
    """Accuracy, precision, recall and f1 of class 1."""
    n = Counter(pairs)
    tp, fp, fn = n[1, 1], n[0, 1], n[1, 0]
    ratio = lambda a, b: a / b if b else 0.0
    return [ratio(tp + n[0, 0], sum(n.values())), ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn)]


def test_top_terms_by_group_equal_a_count(spark):
    rng = np.random.default_rng(1)
    rows = [(k % 3, [f"t{x}" for x in rng.zipf(1.3, 30) % 400]) for k in range(300)] + [(3, []), (3, None), (4, ["a", "a", "b"])]
    table = spark.createDataFrame(rows, "week int, terms array<string>")
    for size in (1, 50, 10_000):
        expected = set()
        for week in range(5):
            counts = Counter(t for w, terms in rows if w == week for t in terms or [])
            expected |= {(week, t) for t, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:size]}
        assert {tuple(r) for r in feat.top_terms_by(table, "week", size).collect()} == expected


def test_vocabulary_drift_has_every_week(spark, small_dir):
    rows = reviews.vocabulary_drift_by_week(spark, small_dir).collect()
    trained = {r["term"] for r in reviews.build_vocabulary(spark, small_dir).collect()}
    requests = feat.add_terms(read_table(spark, small_dir, "requests").where("text is not null"), "text", "terms").select("received_at", "terms").collect()
    weeks = {}
    for r in requests:
        day = r["received_at"].date()
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), set()).update(r["terms"])
    assert {r["week_start"] for r in rows} >= set(weeks)
    for r in rows:
        own = weeks.get(r["week_start"], set())
        assert len(own) <= 20_000 and (r["n_terms"], r["n_shared"]) == (len(own), len(own & trained))
        assert r["jaccard"] == pytest.approx(len(own & trained) / len(own | trained))
