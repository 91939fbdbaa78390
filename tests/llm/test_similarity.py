from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textwatch.llm.components import components
from textwatch.llm.decontamination import find_leaks
from textwatch.llm.jaccard_join import _alike, _matched_neighbours, prefix_length, similar_documents
from textwatch.llm.sharding import assign_shards
from textwatch.llm.shingles import shingle_set


def words(rng, n):
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert set(found) == set(range(51)) | set(range(100, 130))
    assert len({found[k] for k in range(51)}) == len({found[k] for k in range(100, 130)}) == 1 and found[0] != found[100]


def test_join_equals_brute_force(spark, odd_docs):
    rng = np.random.default_rng(3)
    texts = {}
    for group in range(25):
        base = words(rng, int(rng.integers(40, 160)))
        for copy in range(int(rng.integers(1, 9))):
            own = list(base)
            for at in rng.integers(0, len(own), int(rng.integers(0, 5))):
                own[at] = f"edit{rng.integers(1000)}"
            texts[len(texts) + 10] = " ".join(own)
    sets = {k: set(shingle_set(t).tolist()) for k, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in similar_documents(docs).collect()}
    assert {k: rows[k]["n_links"] for k in texts} == {k: sum(k in pair for pair in links) for k in texts}
    assert all(rows[a]["class_id"] == rows[b]["class_id"] <= a for a, b in links)

    odd = sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in similar_documents(odd_docs).collect())
    assert odd == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 5, 1), (5, 5, 1), (6, 6, 0)]
    assert similar_documents(odd_docs.limit(0)).count() == 0
    assert prefix_length(0.8, 0.995) == 8


def test_join_at_a_low_threshold(spark):
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(40):
        same = words(rng, 84)
        texts += [" ".join(same + words(rng, 36)) for _ in range(2)]
    # 80 of 152 shingles agree in each pair.
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert similar_documents(docs, threshold=0.5).where("n_links = 1").count() >= 78


def test_trees_match_by_labels_alone_and_sketches_come_later():
    labels = [b"\0aab", b"\0aac", b"\0abc", b"\1abc"]
    parts = [pa.record_batch({"label": labels[k : k + 2], "node": pa.array([k, k + 1])}) for k in (0, 2)]
    edges = pa.Table.from_batches(_matched_neighbours(2)(iter(parts))).to_pylist()
    assert edges == [{"a": 0, "b": 1}]
    near, far = b"\0" * 16, b"\x0f" * 16
    pairs = pa.record_batch({"a": [1, 2], "b": [3, 4], "sketch_a": [near, near], "sketch_b": [near, far]})
    assert [b.to_pylist() for b in _alike(0.8)(iter([pairs]))] == [[{"a": 1, "b": 3}]]


@pytest.mark.parametrize("portion", [250_000, 60])
def test_leaks_with_and_without_an_edit(spark, odd_docs, monkeypatch, portion):
    monkeypatch.setattr("textwatch.llm.decontamination.PORTION_WORDS", portion)
    rng = np.random.default_rng(4)
    items = [words(rng, n) for n in (5, 9, 14, 30, 60, 90)] + [["too", "short"]]
    docs = []
    for at, item in enumerate(items):
        for shift in range(9):
            docs.append((100 * at + shift, " ".join([*words(rng, 40 + shift), *item, *words(rng, 25)])))
    edited = list(items[4])
    edited[30] = "changed"
    docs += [(900, " ".join([*words(rng, 33), *edited, *words(rng, 9)]).upper()), (901, " ".join(items[5][:40]))]
    benchmark = spark.createDataFrame([*((k, " ".join(i)) for k, i in enumerate(items)), (50, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert set(found) == {(100 * k + s, k) for k in range(6) for s in range(9)} | {(900, 4)}
    assert found[(900, 4)] == pytest.approx(51 / 61)
    assert find_leaks(odd_docs, benchmark).count() == find_leaks(odd_docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [2_000, 20_000, 10**9])
def test_shards_fit_their_limit(spark, odd_docs, limit):
    # A third of the rows share one key.
    docs = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90 + 1).cast("int")).alias("text"))
    docs = docs.union(docs.limit(1).select(F.lit(5000), F.repeat(F.lit("y"), 30_000)))
    rows = assign_shards(docs, limit)
    sizes = rows.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    assert rows.count() == 3001
    assert sizes.where((F.col("bytes") > limit) & (F.col("n") > 1)).count() == 0
    assert limit < 10**9 or sizes.count() == 1
    assert assign_shards(odd_docs, limit).count() == 7 and assign_shards(odd_docs.limit(0), limit).count() == 0
