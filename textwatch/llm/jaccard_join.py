"""Similarity join of documents on five-word shingles, by an LSH forest of MinHash signatures.

1. Every document gets its set of shingles, a digest of the set, and for each tree of the
   forest a label of MinHash values. Documents with equal sets are one vertex from here on.
2. Each tree is a prefix trie, held as the sorted list of its labels. Neighbours in the list
   match when they share a long enough prefix. The prefix starts at the whole label and is
   shortened until a pair at the threshold is found with the target recall. A sketch of all
   MinHash values then drops matches that only share a passage. The lists hold no sketches:
   they have a row for every tree, and few vertices match.
3. Matched vertices form candidate groups. Within a group, the exact similarity of every pair
   is computed, in blocks of bounded size, so that large groups spread over many tasks.

Pairs never become rows: a block returns the number of links of each vertex and a few links
that hold its classes together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textwatch.llm.batches import map_texts
from textwatch.llm.components import components
from textwatch.llm.keyed_rows import split_by_keys
from textwatch.llm.shingles import shingle_set
from textwatch.llm.storage import stored

TREES = 32
LABEL_VALUES = 10
#: Of each value, a label has the last byte; a sketch has one bit of so many values.
SKETCH_BITS = 128
#: Matched neighbours are not followed if their estimated similarity is this far below the threshold.
SKETCH_MARGIN = 0.2
#: A block of one candidate group has about so many vertices, and so many shingles, at most.
BLOCK_VERTICES = 1024
BLOCK_SHINGLES = 3_000_000


def prefix_length(threshold: float, target_recall: float, trees: int = TREES) -> int:
    """The longest prefix at which the forest still finds pairs at the threshold often enough."""
    length = LABEL_VALUES
    while length > 1 and 1 - (1 - threshold**length) ** trees < target_recall:
        length -= 1
    return length


def _minhash(shingles: np.ndarray) -> np.ndarray:
    """TREES * LABEL_VALUES MinHash values of a non-empty set."""
    random = np.random.default_rng(20_001)
    a = (random.integers(0, 2**31, TREES * LABEL_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
    b = random.integers(0, 2**32, TREES * LABEL_VALUES, dtype=np.uint32)[:, None]
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    parts = [(low[k : k + 512] * a + b).min(axis=1) for k in range(0, len(low), 512)]
    return np.minimum.reduce(parts)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, labels, sketches = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            if len(shingles):
                values = _minhash(shingles)
                digests.append(hashlib.md5(shingles.tobytes()).digest())
                labels.append(values.astype(np.uint8).tobytes())
                sketches.append(np.packbits((values[:SKETCH_BITS] >> np.uint32(16)) & np.uint32(1)).tobytes())
            else:
                for column in (digests, labels, sketches):
                    column.append(None)
        columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(labels, pa.binary()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "vertex", "n_shingles", "labels", "sketch"])


def _fixed(column: pa.Array) -> np.ndarray:
    """Binary values of equal length as a byte matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def _matched_neighbours(prefix: int):
    """Edges between neighbours of the sorted labels that share ``prefix`` values of one tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            label, node = _fixed(batch.column("label")), batch.column("node").to_numpy()
            if last is not None:
                label, node = (np.concatenate([x, y]) for x, y in zip(last, (label, node)))
            last = tuple(x[-1:].copy() for x in (label, node))
            at = np.flatnonzero((label[1:, : 1 + prefix] == label[:-1, : 1 + prefix]).all(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(node[at + 1])], names=["a", "b"])

    return run


def _alike(threshold: float):
    """Edges whose sketches don't rule out the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            differ = np.bitwise_count(_fixed(batch.column("sketch_a")) ^ _fixed(batch.column("sketch_b"))).sum(axis=1) / SKETCH_BITS
            yield batch.select(["a", "b"]).filter(pa.array(1 - 2 * differ >= threshold - SKETCH_MARGIN - 1e-6))

    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    owner, column = owner[count[column] > 1], common[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(256, 8_000_000 // len(sets))
    for start in range(0, common[-1] + 1, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    return shared


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected class."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root[None, :], len(linked)).min(axis=1)
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _verified(threshold: float):
    """For each vertex of two blocks: its class within them and the documents it is linked to."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*(batch.column(k) for k in ("component", "i", "j", "block", "vertex", "copies", "text"))):
                *place, vertex, copies, text = (x.as_py() for x in row)
                shingles = shingle_set(text)
                # Another document may share the id of the one that stands for the vertex.
                if hashlib.md5(shingles.tobytes()).digest() == vertex:
                    yield *place, vertex, copies, shingles

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, i, j), group in groupby(rows(batches), key=lambda r: r[:3]):
            _, _, _, block, vertex, copies, sets = zip(*group)
            if len(vertex) < 2:
                continue
            size = np.array([len(s) for s in sets], dtype=np.float64)
            # |A & B| >= t (|A| + |B|) / (1 + t) says the same as |A & B| / |A | B| >= t.
            linked = _shared(sets) >= threshold * (size[:, None] + size[None, :]) / (1 + threshold) - 1e-6
            np.fill_diagonal(linked, False)
            if i != j:
                linked &= np.not_equal.outer(block, block)
            links = linked @ np.array(copies, dtype=np.int64)
            at, root = np.flatnonzero(links), _roots(linked)
            ends = [pa.array([vertex[k] for k in which], pa.binary()) for which in (at, root[at])]
            yield pa.RecordBatch.from_arrays([*ends, pa.array(links[at], pa.int64())], names=["a", "b", "links"])

    return run


def similar_documents(docs: DataFrame, threshold: float = 0.8, target_recall: float = 0.995) -> DataFrame:
    """Columns (doc_id, class_id, n_links), one row per row of ``docs`` (doc_id, text).

    ``n_links`` counts the other documents whose shingle sets have at least the threshold's
    Jaccard similarity, copies included. ``class_id`` is the smallest doc_id of all documents
    that such links connect, and the document's own where it has none. Documents that are null
    or have no words link to nothing. Rows that share a doc_id are documents of their own.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(map_texts(texts, _signatures, "doc_id long, vertex binary, n_shingles long, labels binary, sketch binary"), "forest")
    signed_texts = signed.where("vertex is not null")
    vertices = signed_texts.groupBy("vertex").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    vertices = stored(vertices, "forest")

    # In the trees, a vertex goes by a short hash. Two that share one only become candidates.
    node = F.xxhash64("vertex").alias("node")
    # Copies have the same labels. Those of texts without a copy aren't shuffled to find that out.
    copied, single = split_by_keys(signed_texts.select("vertex", "labels", "sketch"), vertices.where("copies > 1").select("vertex"), "vertex")
    signatures = single.union(copied.dropDuplicates(["vertex"]))
    trees = signatures.select(node, "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    label = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")), F.expr(f"substring(labels, tree * {LABEL_VALUES} + 1, {LABEL_VALUES})"))
    sorted_labels = trees.select(label.alias("label"), "node").repartitionByRange("label", "node").sortWithinPartitions("label", "node")
    matched = sorted_labels.mapInArrow(_matched_neighbours(prefix_length(threshold, target_recall)), "a long, b long")
    matched = stored(matched.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "forest")
    ends = matched.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sketches = split_by_keys(signed_texts.select(node, "sketch"), ends, "node")[0].dropDuplicates(["node"])
    matched = matched.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    matched = matched.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_alike(threshold), "a long, b long")
    groups = stored(components(matched).toDF("node", "component"), "forest")

    sizes = stored(vertices.select(node, "vertex", "copies", "first_id", "n_shingles").join(groups, "node").drop("node"), "forest")
    blocks = sizes.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_VERTICES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = sizes.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("vertex"), "blocks").cast("int"))
    members = members.select(F.col("first_id").alias("doc_id"), "component", "vertex", "copies", "blocks", "block")
    # Most texts have no candidate and aren't shuffled.
    candidates, _ = split_by_keys(texts, sizes.select(F.col("first_id").alias("doc_id")), "doc_id")
    # Texts are shuffled, and not their shingles, which take several times the room.
    in_blocks = candidates.join(members, "doc_id").select(
        "component", "block", "vertex", "copies", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other")
    in_blocks = in_blocks.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "vertex")
    verified = stored(map_texts(in_blocks, _verified(threshold), "a binary, b binary, links long"), "forest")

    classes = components(verified.select("a", "b")).toDF("vertex", "component")
    links = verified.groupBy(F.col("a").alias("vertex")).agg(F.sum("links").alias("links"))
    known = vertices.select("vertex", "copies", "first_id").join(classes, "vertex", "left").join(links, "vertex", "left")
    known = known.withColumn("component", F.coalesce("component", "vertex"))
    lowest = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = known.join(lowest, "component").select("vertex", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "vertex").join(known, "vertex", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
