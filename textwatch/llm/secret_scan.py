"""Secret scans: known credential patterns, and random strings found by token efficiency.

A tokeniser writes ordinary words with few tokens, but needs many for random characters. Long
strings with few characters per token are therefore reported as ``random``, unless they are
known digests or identifiers (hexadecimal hashes, UUIDs, numbers, dates) or lie in a pattern's match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from textwatch.llm.batches import map_texts
from textwatch.llm.bpe import ForcedBoundaryEncoder
from textwatch.llm.spans import overlap_test

KINDS = ["assign", "access", "hex", "random"]
PLACEHOLDER = "[secret]"

ASSIGN = re.compile(
    r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_VALUE = 12
#: A text without these, in lower case, has no assignment.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
ACCESS_LENGTH = 18
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")

LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}+")
#: Strings with fewer characters per token count as random; words have 2 and more.
MIN_CHARS_PER_TOKEN = 1.7
#: Below 20 characters, numbers may have any signs (date ranges), and times and MAC addresses count too.
IDENTIFIER = re.compile(
    r"[0-9_-]+|[0-9+/_=-]{12,19}|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9-]{2,8}Z?|[0-9a-fA-F]{2}(?:-[0-9a-fA-F]{2}){5}|(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
)

SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: str, encoder: ForcedBoundaryEncoder) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and kind; offsets count code points."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = overlap_test(found)
    for m in LONG_STRING.finditer(text):
        if IDENTIFIER.fullmatch(m[0]) or known(*m.span()):
            continue
        if len(m[0]) < MIN_CHARS_PER_TOKEN * len(encoder.encode(m[0].encode())) / 4:
            found.append(("random", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _over_texts(docs: DataFrame, tokenizer: str, column: str, of: Callable, kind: pa.DataType, schema) -> DataFrame:
    """Put ``of(text, spans)`` of every row into one column; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryEncoder(tokenizer)
        for batch in batches:
            values = pa.array([of(t.as_py(), secret_spans(t.as_py() or "", encoder)) for t in batch.column("text")], kind)
            kept = [n for n in schema.names if n != column]
            columns = {n: batch.column(n) for n in kept} | {column: values}
            yield pa.RecordBatch.from_arrays([columns[n] for n in schema.names], names=schema.names)

    return map_texts(docs, run, schema)


def find_secrets(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the text by its ``secrets``, an array of (kind, start, end); other columns stay."""
    schema = docs.drop("secrets").withColumn("secrets", F.lit(None).cast(SPANS)).drop("text").schema
    return _over_texts(docs.drop("secrets"), tokenizer, "secrets", lambda _, spans: [dict(zip(("kind", "start", "end"), s)) for s in spans], _SPAN_TYPE, schema)


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every stretch of secrets replaced by a placeholder."""
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The same rows and columns, with secrets taken out of the texts; null texts stay null."""
    return _over_texts(docs, tokenizer, "text", redacted, pa.string(), docs.schema)


def joined_spans(spans: Column) -> Column:
    """Spans as one string: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
