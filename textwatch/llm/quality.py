"""Quality rules for documents: plain counts and tokeniser fertility.

A tokeniser's vocabulary mirrors ordinary writing. Text that it cuts into unusually short or
long tokens, into raw bytes or into few distinct tokens is seldom prose. Each document gets
its characters per token, its share of byte-fallback tokens and the entropy of its tokens.
These are held against the bands of its language, which come from all documents of that
language and of similar length. Languages differ in all three, so no document is held against
the bands of another language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from textwatch.llm.batches import map_texts
from textwatch.llm.bpe import ForcedBoundaryEncoder
from textwatch.llm.storage import stored

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

#: Documents with fewer words fail, as do those with a larger share of repeated words.
MIN_WORDS = 50
MAX_REPEATED = 0.5

#: Half the width of a band, in standard deviations estimated from the quartiles.
BAND_WIDTH = 4.5
#: The least standard deviations assumed: characters per token, entropy in bits, byte share.
LEAST_SPREAD = {"chars_per_token": 0.03, "token_entropy": 0.04, "byte_share": 0.01}
#: Bands need so many different documents.
MIN_BAND_DOCS = 30
#: Smaller classes take in so many length classes on either side: half to twice the length.
NEAR_CLASSES = 2
#: Bands that are joined without moving the documents; 100,000 take about 10 MB.
SENT_BANDS = 100_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
MEASURES = list(LEAST_SPREAD)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs twice or more."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]
    windows = windows * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= again
    return int(covered.sum())


def _measures(text: str, encoder: ForcedBoundaryEncoder, raw_byte: np.ndarray) -> tuple:
    data = text.encode("utf-8", errors="replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    counts = (len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), _repeated_words(words))
    ids = np.frombuffer(encoder.encode(data), dtype="<u4")
    if not len(ids):
        return (*counts, 0, 0.0, 0.0, 0.0)
    seen = np.bincount(ids)
    seen = seen[seen > 0] / len(ids)
    entropy = float(-(seen * np.log2(seen)).sum())
    return (*counts, len(ids), len(text) / len(ids), entropy, float(raw_byte[ids].mean()))


def measure(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add word, symbol, repeat and token figures of every whole text.

    A null text counts as empty: all its figures are 0. Columns that have a figure's name are
    replaced.
    """
    docs = docs.drop(*COUNTS, *MEASURES)
    schema = docs
    for name in COUNTS:
        schema = schema.withColumn(name, F.lit(0).cast("long"))
    for name in MEASURES:
        schema = schema.withColumn(name, F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryEncoder(tokenizer)
        raw_byte = np.array([len(t) == 1 and t[0] >= 0x80 for t in encoder.token_bytes])
        for batch in batches:
            rows = [_measures(x.as_py() or "", encoder, raw_byte) for x in batch.column(text)]
            columns = list(zip(*rows)) or [()] * (len(COUNTS) + len(MEASURES))
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)
            added = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *COUNTS, *MEASURES])

    return map_texts(docs, run, schema.schema)


def _length_class() -> Column:
    """Documents of similar length: each class ends at 1.4 times the words where it begins."""
    return F.floor(2 * F.log2(F.greatest(F.col("n_words"), F.lit(1)).cast("double"))).cast("int")


def fertility_bands(measured: DataFrame, language: str = "lang") -> DataFrame:
    """Lower and upper bounds of each measure by language and length, from all documents.

    Documents that agree in all figures are copies and count once, so that a text which was
    copied often doesn't set the band. A class with too few documents gets the bands of the same
    language over neighbouring lengths; if these are too few as well, it has none.
    """
    long_enough = measured.where(F.col("n_words") >= MIN_WORDS)
    single = long_enough.select(F.coalesce(language, F.lit("")).alias("language"), _length_class().alias("length"), "n_tokens", *MEASURES).distinct()
    own = F.struct(F.lit(False).alias("near"), F.col("length"))
    near = [F.struct(F.lit(True).alias("near"), (F.col("length") + k).alias("length")) for k in range(-NEAR_CLASSES, NEAR_CLASSES + 1)]
    counted = single.select("language", F.explode(F.array(own, *near)).alias("class"), *MEASURES)
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(2000)).alias(m) for m in MEASURES]
    bands = counted.groupBy("language", "class.length", "class.near").agg(F.count("*").alias("n"), *quartiles)
    columns = []
    for m in MEASURES:
        spread = F.greatest((F.col(m)[2] - F.col(m)[0]) / 1.349, F.lit(LEAST_SPREAD[m]))
        columns += [(F.col(m)[1] - BAND_WIDTH * spread).alias(f"{m}_low"), (F.col(m)[1] + BAND_WIDTH * spread).alias(f"{m}_high")]
    enough = bands.where(F.col("n") >= MIN_BAND_DOCS)
    return enough.groupBy("language", "length").agg(F.min_by(F.struct(*columns), "near").alias("band")).select("language", "length", "band.*")


def judge(measured: DataFrame, language: str = "lang") -> DataFrame:
    """Add base_failed and kept: the plain rules, then the fertility bands.

    Documents without a band pass the second test. ``measured`` is read twice, so it should be a
    stored table. No row is lost or repeated.
    """
    bounds = [f"{m}_{side}" for m in MEASURES for side in ("low", "high")]
    bands = stored(fertility_bands(measured, language), "quality")
    # One row for each language and length; sent to every executor unless there are very many.
    sent = F.broadcast if bands.count() <= SENT_BANDS else lambda rows: rows
    band = bands.select(F.col("language").alias("_language"), F.col("length").alias("_length"), F.struct(*bounds).alias("_band"))
    rows = measured.drop("base_failed", "kept", "_language", "_length", "_band")
    rows = rows.withColumns({"_language": F.coalesce(F.col(language), F.lit("")), "_length": _length_class()})
    rows = rows.join(sent(band), ["_language", "_length"], "left")
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col("_band")[f"{m}_low"], F.col("_band")[f"{m}_high"])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
    return rows.drop("_language", "_length", "_band")


def quality_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Figures and verdict of every document, without its text."""
    return judge(stored(measure(docs, tokenizer).drop("text"), "quality"))
