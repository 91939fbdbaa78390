import hashlib
import math

import pytest

from textwatch.operators import split
from textwatch.operators.split import assign_split, class_quotas, split_sizes


@pytest.mark.parametrize(
    "counts,expected",
    [
        ({0: 5, 1: 5}, {0: (4, 1), 1: (4, 1)}),
        ({0: 7, 1: 3}, {0: (6, 1), 1: (2, 1)}),
        ({0: 58, 1: 341}, {0: (46, 12), 1: (273, 68)}),
    ],
)
def test_split_sizes(counts, expected):
    assert split_sizes(counts, 0.2) == expected


def test_split_sizes_single_class_and_errors():
    assert split_sizes({0: 11}, 0.2, stratify=False) == {None: (8, 3)}
    with pytest.raises(ValueError):
        split_sizes({0: 9, 1: 1}, 0.2)
    with pytest.raises(ValueError):
        split_sizes({0: 2, 1: 2}, 0.2)


def test_ceiling_taken_in_doubles():
    assert split_sizes({0: 50, 1: 50}, 0.07) == {0: (46, 4), 1: (46, 4)}
    assert math.ceil(0.07 * 100) == 8


def _brute(rows, test_size=0.2, seed=42):
    counts = {}
    for _, label in rows:
        counts[label] = counts.get(label, 0) + 1
    sizes = split_sizes(counts, test_size)
    out = {}
    for label in counts:
        keyed = sorted((hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k) for k, lab in rows if lab == label)
        for i, (_, k) in enumerate(keyed):
            out.setdefault(k, []).append("train" if i < sizes[label][0] else "test")
    return out


def test_split_matches_brute_force_and_ignores_partitioning(spark):
    rows = [(k, k % 3 == 0 and 1 or 0) for k in range(1, 4001)] + [(7, 0), (7, 0)]  # repeated keys
    df = spark.createDataFrame(rows, "key long, label int")
    expected = _brute(rows)
    results = []
    for parts in (1, 7):
        got = assign_split(df.repartition(parts), "key", "label").collect()
        assert len(got) == len(rows)
        by_key = {}
        for r in got:
            by_key.setdefault(r["key"], []).append(r["split"])
        results.append({k: sorted(v) for k, v in by_key.items()})
    assert results[0] == results[1]
    assert results[0] == {k: sorted(v) for k, v in expected.items()}


def test_split_quotas_exact(spark):
    df = spark.createDataFrame([(k, k % 5) for k in range(997)], "key long, label long")
    got = assign_split(df, "key", "label").groupBy("label", "split").count().collect()
    counts = {(r["label"], r["split"]): r["count"] for r in got}
    sizes = split_sizes({c: len([k for k in range(997) if k % 5 == c]) for c in range(5)})
    for c, (n_train, n_test) in sizes.items():
        assert counts[(c, "train")] == n_train
        assert counts[(c, "test")] == n_test


def test_unstratified(spark):
    df = spark.createDataFrame([(k, 1) for k in range(11)], "key long, label int")
    got = assign_split(df, "key", None).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 8, "test": 3}


@pytest.mark.parametrize("rows_of", [lambda c: 2 + c * c % 11, lambda c: 7])
def test_distributed_quotas_equal_split_sizes(spark, rows_of):
    """Also with equal classes, whose remainders all tie."""
    counts = {c: rows_of(c) for c in range(300)}
    labels = spark.createDataFrame([(c,) for c, n in counts.items() for _ in range(n)], "_label long")
    for test_size in (0.2, 0.37):
        if min(sum(counts.values()) * test_size, sum(counts.values()) * (1 - test_size)) < len(counts):
            continue
        quotas, n = class_quotas(labels, test_size)
        assert n == sum(counts.values())
        assert {r["_label"]: r["_quota"] for r in quotas.collect()} == {c: q[0] for c, q in split_sizes(counts, test_size).items()}


def test_distributed_quotas_refuse_what_split_sizes_refuses(spark):
    for labels in ([], [(None,), (None,), (1,), (1,)], [(1,), (1,), (1,), (2,)], [(1,), (1,), (2,), (2,)]):
        with pytest.raises(ValueError):
            class_quotas(spark.createDataFrame(labels, "_label long"))


def test_many_classes_are_split_alike(spark, monkeypatch):
    df = spark.createDataFrame([(k, k % 40) for k in range(997)], "key long, label long")
    expected = {tuple(r) for r in assign_split(df, "key", "label").collect()}
    monkeypatch.setattr(split, "MAX_CLASSES", 39)
    assert {tuple(r) for r in assign_split(df, "key", "label").collect()} == expected


def test_more_classes_than_are_collected(spark):
    df = spark.range(1_200_000).selectExpr("id AS key", "id % 200000 AS label")
    sides = assign_split(df, "key", "label").groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in sides} == {"train": 960_000, "test": 240_000}
