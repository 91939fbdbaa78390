"""Benchmark decontamination: finds benchmark items inside documents, in DataFrame functions only.

The texts' words become windows of five-word shingles, and each window gets a 64-bit SimHash.
Items give all their windows, documents only those on a grid; an item's copy therefore always
has a window that starts where a document's window does. Window and grid are sized to the
item, so that one of them also fits beside an edit which leaves the copy similar.

Fingerprints within ``RADIUS`` bits of each other agree in at least one of ``RADIUS + 1``
blocks. Looking up each block finds all of them. What is found is then compared exactly: the
item against the stretch of the document that the match points at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from textwatch.llm.storage import stored

SHINGLE = 5
RADIUS = 3
BLOCK_BITS = 64 // (RADIUS + 1)
#: (least shingles of an item, shingles in a window, step of the grid), from long items to short.
#: Windows are odd, so that each bit has a majority.
WINDOWS = [(23, 13, 8), (10, 5, 4), (1, 1, 1)]
#: Items are looked up in portions of about so many words. A word gives up to four index entries
#: of some 60 bytes, so that a portion takes 64 MB on every executor it is sent to.
PORTION_WORDS = 250_000

_ONES = 0x0101010101010101


def word_codes(text: Column) -> Column:
    """Hashes of the words (letters, marks and digits, in lower case) of a text; none for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _simhash(rows: DataFrame, codes: str, at: str, shingles: int) -> DataFrame:
    """Add ``fingerprint``, the SimHash of the shingles of ``codes`` from position ``at`` on.

    Bit b of the fingerprint is set where more than half of the shingles' hashes have it. Eight
    counters share one 64-bit number, a byte each, so all 64 are counted with eight sums.
    """
    hashed = rows.withColumns({
        f"_h{k}": F.xxhash64(*(F.get(F.col(codes), F.col(at) + F.lit(k + i)) for i in range(SHINGLE))) for k in range(shingles)
    })
    bits = []
    for j in range(8):
        count = reduce(lambda a, b: a + b, (F.shiftright(f"_h{k}", j).bitwiseAND(F.lit(_ONES)) for k in range(shingles)))
        most = (count + F.lit((63 - shingles // 2) * _ONES)).bitwiseAND(F.lit(64 * _ONES))
        bits.append(F.shiftleft(most, 1) if j == 7 else F.shiftright(most, 6 - j))
    return hashed.withColumn("fingerprint", reduce(lambda a, b: a.bitwiseOR(b), bits)).drop(*(f"_h{k}" for k in range(shingles)))


def _index_keys(fingerprint: str) -> Column:
    """One key for each block of bits: the block's number above its bits."""
    low = (1 << BLOCK_BITS) - 1
    return F.array(*(
        F.shiftright(fingerprint, b * BLOCK_BITS).bitwiseAND(F.lit(low)) + F.lit(b << BLOCK_BITS) for b in range(RADIUS + 1)
    ))


def _weighted(codes: Column) -> Column:
    """Shingles numbered by occurrence, so that set operations respect how often each occurs."""
    shingles = F.transform(F.sequence(F.lit(1), F.size(codes) - SHINGLE + 1), lambda i: F.xxhash64(F.slice(codes, i, SHINGLE)))
    return F.transform(shingles, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(shingles, F.lit(1), i), lambda x: x == h))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Columns (doc_id, item_id, similarity) for every benchmark item that a document holds.

    The similarity is the weighted Jaccard similarity of the item's shingles and those of the
    document's stretch of the same length; only pairs at or above the threshold are returned,
    each once. Texts and items that are null or have fewer than five words never match.
    """
    items = benchmark.select("item_id", word_codes(F.col("text")).alias("item")).where(F.size("item") >= SHINGLE)
    items = items.withColumn("item_key", F.xxhash64("item_id", "item")).dropDuplicates(["item_key"])
    codes = docs.select("doc_id", word_codes(F.col("text")).alias("codes")).where(F.size("codes") >= SHINGLE)
    portions = -(-(items.agg(F.sum(F.size("item"))).first()[0] or 0) // PORTION_WORDS)
    found = []
    for portion in range(portions):
        part = items.where(F.pmod("item_key", F.lit(portions)) == portion)
        upper = None
        for least, shingles, step in WINDOWS:
            size = F.size("item") - SHINGLE + 1
            sized = part.where((size >= least) if upper is None else (size >= least) & (size < upper))
            upper = least
            if sized.isEmpty():
                continue
            found.append(_matches(codes, sized, shingles, step))
    if not found:
        return codes.join(items, F.lit(False)).select("doc_id", "item_id", F.lit(0.0).alias("similarity"))
    # Stored, since the optimiser would otherwise compare stretches before their fingerprints.
    pairs = stored(reduce(DataFrame.union, found).distinct(), "leaks").join(items.select("item_key", "item"), "item_key")
    shared = F.size(F.array_intersect(_weighted(F.col("stretch")), _weighted(F.col("item"))))
    total = F.size("stretch") + F.size("item") - 2 * (SHINGLE - 1) - shared
    scored = pairs.where(F.size("stretch") >= SHINGLE).withColumn("similarity", shared / total)
    return scored.where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def _matches(codes: DataFrame, items: DataFrame, shingles: int, step: int) -> DataFrame:
    """Stretches (doc_id, item_id, item_key, stretch) whose windows lie within the radius."""
    last = F.greatest(F.size("item") - SHINGLE + 1 - shingles, F.lit(0))
    of_items = _simhash(items.withColumn("offset", F.explode(F.sequence(F.lit(0), last))), "item", "offset", shingles)
    of_items = of_items.select("item_id", "item_key", F.size("item").alias("n_words"), "offset", F.col("fingerprint").alias("item_print"), F.explode(_index_keys("fingerprint")).alias("key"))
    last = F.greatest(F.size("codes") - SHINGLE + 1 - shingles, F.lit(0))
    windows = _simhash(codes.withColumn("at", F.explode(F.sequence(F.lit(0), last, F.lit(step)))), "codes", "at", shingles)
    probes = windows.withColumn("key", F.explode(_index_keys("fingerprint")))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    return probes.join(F.broadcast(of_items), "key").where(near).select("doc_id", "item_id", "item_key", F.slice("codes", start + 1, F.col("n_words")).alias("stretch"))
