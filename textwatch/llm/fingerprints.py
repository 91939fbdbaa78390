"""Document fingerprints from improbable features, which tell how much of a text two documents share.

Every stretch of ``WINDOW`` bytes has an entropy, and some entropies are rarer than others in the
corpus. Of neighbouring windows, the rarest is picked, and one that wins often enough becomes a
feature of the text. Since this depends on the surrounding bytes only, a passage has the same
features wherever it stands. Features are hashed into Bloom filters; when one is full, the next
is chained to it. Two fingerprints are compared by the bits that their filters have in common
beyond those expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from textwatch.llm.batches import map_texts

WINDOW = 32
#: A window is a feature if it is the rarest of so many frames of ``WINDOW`` neighbours.
MIN_WINS = 8
#: Entropies are told apart in steps of 1/32 bit; windows below two bits say too little to be features.
CLASSES = 32 * 5 + 1
LEAST_CLASS = 64
FILTER_BYTES = 256
FILTER_FEATURES = 160
BITS_A_FEATURE = 5
#: Texts are gone through in sections of so many bytes, whatever their length.
SECTION = 1 << 17
#: So many texts are decoded at once.
TEXTS = 256

_SCALE = 1 << 20
_COUNTS = np.arange(WINDOW + 1)
#: c * log2(c) as integers, so that sums don't depend on their order, and what the c-th of equal bytes adds.
_C_LOG_C = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * _SCALE).astype(np.int32)
_ADDED = np.diff(_C_LOG_C, prepend=np.int32(0))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Entropy class of every window of a byte array, by the byte each starts at."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.empty(0, dtype=np.int32)
    # How often each byte occurs in the window that it starts, and in the one that it ends.
    ahead, behind = np.ones(len(data), dtype=np.uint8), np.ones(len(data), dtype=np.uint8)
    for lag in range(1, WINDOW):
        same = (data[:-lag] == data[lag:]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    # The next window loses this one's first byte and gains the byte behind it.
    steps = np.empty(n, dtype=np.int32)
    steps[0] = _C_LOG_C[np.bincount(data[:WINDOW])].sum()
    np.subtract(_ADDED.take(behind[WINDOW:]), _ADDED.take(ahead[: n - 1]), out=steps[1:])
    # Entropy is log2(WINDOW) minus the mean of log2(c), here in steps of 1/32 bit.
    return (WINDOW.bit_length() - 1) * 32 - (np.cumsum(steps, dtype=np.int32) >> 20)


def _laid_out(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, each filled up to one window, and the place each starts at."""
    parts = [(t or "").encode("utf-8", errors="replace") for t in texts]
    parts = [p.ljust(WINDOW, b"\0") if p else p for p in parts]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts


def _slices(column: pa.Array) -> Iterator[list[str | None]]:
    return (column.slice(k, TEXTS).to_pylist() for k in range(0, len(column), TEXTS))


def _sections(data: np.ndarray, starts: np.ndarray, around: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """(first, last, offset, classes, valid) for sections of windows, with ``around`` more on both sides.

    Windows that reach from one text into the next aren't valid.
    """
    total = len(data) - WINDOW + 1
    for first in range(0, max(total, 0), SECTION):
        last = min(first + SECTION, total)
        low, high = max(first - around, 0), min(last + around, total)
        classes = entropy_classes(data[low : high + WINDOW - 1])
        valid = np.ones(high - low, dtype=bool)
        between = starts[np.searchsorted(starts, low, side="right") : np.searchsorted(starts, high + WINDOW)]
        crossing = (between[:, None] - np.arange(1, WINDOW)).ravel() - low
        valid[crossing[(crossing >= 0) & (crossing < len(valid))]] = False
        yield first, last, low, classes, valid


def class_counts(docs: DataFrame, text: str = "text") -> list[int]:
    """How many windows of all texts fall in each entropy class: what ``with_fingerprint`` calls rare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            for texts in _slices(batch.column(0)):
                for _, _, _, classes, valid in _sections(*_laid_out(texts), around=0):
                    counts += np.bincount(classes[valid], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), pa.array(counts)], names=["class", "n"])

    rows = map_texts(docs.select(text), run, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).collect()
    found = {r["class"]: r["n"] for r in rows}
    return [found.get(k, 0) for k in range(CLASSES)]


def _features(data: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the features of all texts."""
    places = []
    never = np.int32(CLASSES << 20)
    for first, last, low, classes, valid in _sections(data, starts, around=WINDOW):
        # Rank before place: the minimum of a frame is its rarest window, and of equal ones the first.
        order = np.full(len(classes) + 2 * (WINDOW - 1), never)
        usable = valid & (classes >= LEAST_CLASS)
        order[WINDOW - 1 : 1 - WINDOW] = np.where(usable, (ranks.take(classes) << 20) + np.arange(len(classes), dtype=np.int32), never)
        width = 1
        while width < WINDOW:
            order = np.minimum(order[:-width], order[width:])
            width *= 2
        wins = np.bincount(order[order < never] & 0xFFFFF, minlength=len(classes))
        chosen = np.flatnonzero(wins >= MIN_WINS) + low
        places.append(chosen[(chosen >= first) & (chosen < last)])
    places = np.concatenate(places) if places else np.empty(0, dtype=np.int64)
    words = data[places[:, None] + np.arange(WINDOW)].view("<u8")
    hashes = np.zeros(len(places), dtype=np.uint64)
    for k in range(words.shape[1] if len(places) else 0):
        hashes = (hashes ^ words[:, k]) * _MIX[k]
        hashes ^= hashes >> np.uint64(31)
    return places, hashes * _MIX[0] ^ (hashes >> np.uint64(29))


def fingerprints(texts: list[str | None], ranks: np.ndarray) -> list[bytes]:
    """The chained Bloom filters of each text; none for a text without features."""
    data, starts = _laid_out(texts)
    places, hashes = _features(data, starts, ranks)
    bounds = np.searchsorted(places, starts)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Each text's features fill its filters in turn.
    chains = -(-sizes // FILTER_FEATURES)
    first_filter = np.concatenate([[0], np.cumsum(chains)])
    own = first_filter[owner] + (np.arange(len(places)) - bounds[owner]) // FILTER_FEATURES
    bits = np.zeros((first_filter[-1], FILTER_BYTES * 8), dtype=bool)
    for k in range(BITS_A_FEATURE):
        bits[own, ((hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BYTES * 8)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(first_filter, first_filter[1:])]


def with_fingerprint(docs: DataFrame, counts: list[int], text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as binary column ``name``; all other columns stay.

    ``counts`` comes from ``class_counts``. Only fingerprints made with the same counts can be
    compared. Null and empty texts, and those without enough variety, have an empty fingerprint.
    """
    ranks = np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.int32)
    schema = docs.drop(name).withColumn(name, F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([f for texts in _slices(batch.column(text)) for f in fingerprints(texts, ranks)], pa.binary())
            kept = [n for n in schema.names if n != name]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), found], names=[*kept, name])

    return map_texts(docs, run, schema)


def similarity(a: bytes | None, b: bytes | None) -> float:
    """Share of the features that the shorter fingerprint has in common with the other, from 0 to 1."""
    a, b = sorted((a or b"", b or b""), key=len)
    if a == b:
        return 1.0
    if not a:
        return 0.0
    short, long = (np.frombuffer(x, dtype=np.uint64).reshape(-1, FILTER_BYTES // 8) for x in (a, b))
    others = np.bitwise_count(long).sum(axis=1)
    total = weight = 0.0
    for one in short:
        size = np.bitwise_count(one).sum()
        common = np.bitwise_count(long & one).sum(axis=1)
        most = np.minimum(size, others)
        chance = size * others / (FILTER_BYTES * 8)
        total += size * np.max(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1))
        weight += size
    return float(total / weight)


def likeness(a: Column, b: Column) -> Column:
    """``similarity`` of two fingerprint columns."""

    @F.pandas_udf("double")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) for x, y in zip(left, right)], dtype="float64")

    return run(a, b)
