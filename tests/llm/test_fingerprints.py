from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from textwatch.llm import fingerprints as fp


def words(rng, n):
    return " ".join("".join(chr(97 + x) for x in rng.integers(0, 26, rng.integers(2, 9))) for _ in range(n))


def test_entropy_classes_equal_the_formula():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(97, 123, 300), np.full(60, 45), rng.integers(0, 3, 200)]).astype(np.uint8)
    expected = [160 - sum(c * log2(c) for c in Counter(data[k : k + fp.WINDOW].tolist()).values()) for k in range(len(data) - fp.WINDOW + 1)]
    assert np.abs(fp.entropy_classes(data) - np.array(expected)).max() <= 1
    assert len(fp.entropy_classes(data[: fp.WINDOW - 1])) == 0


def test_fingerprints_depend_on_the_text_alone(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [words(rng, n) for n in (1, 5, 30, 900)] + [None, "", "-" * 500, "é" * 40, "日本語のテキスト" * 9]
    ranks = np.arange(fp.CLASSES, dtype=np.int32)
    alone = [fp.fingerprints([t], ranks)[0] for t in texts]
    assert fp.fingerprints(texts, ranks) == alone and fp.fingerprints(texts[::-1], ranks) == alone[::-1]
    assert alone[4] == alone[5] == alone[6] == b"" and len(alone[3]) > fp.FILTER_BYTES
    monkeypatch.setattr(fp, "SECTION", 100)
    assert fp.fingerprints(texts, ranks) == alone
    assert fp.fingerprints([], ranks) == []


def test_likeness_follows_the_shared_part(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(60):
        own, other = words(rng, 300), words(rng, 300)
        keep = k % 4 * len(own) // 4
        rows.append((k, own, own[:keep] + other[keep:], 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, fingerprint int").repartition(3)
    counts = fp.class_counts(docs)
    assert sum(counts) == sum(len(r[1]) - fp.WINDOW + 1 for r in rows)
    docs = fp.with_fingerprint(fp.with_fingerprint(docs, counts), counts, text="edited", name="other")
    assert docs.columns == ["doc_id", "text", "edited", "fingerprint", "other"]
    near = docs.select(F.col("doc_id") % 4, fp.likeness(F.col("fingerprint"), F.col("other")), fp.likeness(F.col("other"), F.col("other"))).collect()
    for share, found, same in near:
        assert same == 1 and found == pytest.approx(share / 4, abs=0.15)


def test_odd_documents(spark, odd_docs):
    counts = fp.class_counts(odd_docs)
    rows = fp.with_fingerprint(odd_docs, counts).collect()
    found = [r["fingerprint"] for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert len(found) == 7 and found[0] == found[1] == b"" and found[4] == found[5] != b""
    assert fp.with_fingerprint(odd_docs.limit(0), fp.class_counts(odd_docs.limit(0))).count() == 0
    assert fp.similarity(None, b"") == 1 and fp.similarity(found[4], None) == 0
