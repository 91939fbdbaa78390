"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that never stand together inside any vocabulary token can never be
merged, so a text may be cut between them. Each text is cut at all such places, the fragments
(mostly single words) are encoded independently, and their ids are joined. Since fragments
repeat, nearly all of them come from a memo of bounded size instead of the merge loop.

A cut must also leave the tokenizer's word splitting as it was. It is therefore never made
after white space (the splitter looks ahead there), before an apostrophe (a contraction could
begin) or inside a character.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from textwatch.llm.batches import map_texts

#: Fragments remembered by one worker; the memo starts anew beyond that.
MEMO_FRAGMENTS = 200_000

#: How byte-level BPE vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Last two bytes of the white-space characters beyond ASCII, as (first, last, last).
_WIDE_SPACE = [
    (0xC2, 0x85, 0x85), (0xC2, 0xA0, 0xA0), (0x9A, 0x80, 0x80), (0x80, 0x80, 0x8A),
    (0x80, 0xA8, 0xA9), (0x80, 0xAF, 0xAF), (0x81, 0x9F, 0x9F),
]


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def _read_tokens(path: str) -> tuple[list[bytes], dict[int, bytes]]:
    """The bytes of all tokens of a byte-level BPE file in order of id, and those of its added tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _byte_letters()
    tokens = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
    added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    tokens |= added
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)], added


class Decoder:
    """Turns token ids back into text; needs the tokens' bytes alone."""

    def __init__(self, path: str):
        self.token_bytes, _ = _read_tokens(path)

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        tokens = self.token_bytes
        return b"".join([tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", errors="replace")


class ForcedBoundaryEncoder:
    """Encodes with one byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        self.path = path
        self.token_bytes, added = _read_tokens(path)
        self.special = list(added.values())
        ranks = {t: i for i, t in enumerate(self.token_bytes) if t and i not in added}
        self.words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.memo: dict[bytes, bytes] = {}

        joined = np.zeros((256, 256), dtype=bool)
        for token in self.token_bytes:
            joined[list(token[:-1]), list(token[1:])] = True
        free = ~joined
        free[:, 0x27] = False
        free[:, 0x80:0xC0] = False
        free[[*range(9, 14), *range(28, 33)], :] = False
        self.free = free.ravel()
        wide = np.zeros((256, 256), dtype=bool)
        for first, low, high in _WIDE_SPACE:
            wide[first, low : high + 1] = True
        self.after_wide_space = wide.ravel()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The full tokenizer, read once a text holds a special token."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def fragments(self, data: bytes) -> list[bytes]:
        """The text's bytes, cut at every forced boundary."""
        raw = np.frombuffer(data, dtype=np.uint8)
        pairs = (raw[:-1].astype(np.uint16) << 8) | raw[1:]
        cut = self.free[pairs]
        cut[1:] &= ~self.after_wide_space[pairs[:-1]]
        at = [0, *(np.flatnonzero(cut) + 1).tolist(), len(data)]
        return [data[a:b] for a, b in zip(at, at[1:])]

    def fragment_ids(self, fragment: bytes) -> bytes:
        """Ids of one fragment; those that may hold a special token go to the full tokenizer."""
        text = fragment.decode("utf-8", errors="replace")
        if any(s in fragment for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.words.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, data: bytes) -> bytes:
        """Token ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        if not data:
            return b""
        parts = self.fragments(data)
        memo = self.memo
        ids = list(map(memo.get, parts))
        if None in ids:
            if len(memo) > MEMO_FRAGMENTS:
                memo.clear()
            fresh = {p: self.fragment_ids(p) for p in {p for p, i in zip(parts, ids) if i is None}}
            ids = [fresh[p] if i is None else i for p, i in zip(parts, ids)]
            memo.update(fresh)
        return b"".join(ids)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as a binary column (little-endian unsigned 32-bit).

    ``tokenizer`` is the path of a byte-level BPE file that every worker can open. A null text
    counts as empty and has no ids. Other columns pass through; a column already called ``ids``
    is replaced.
    """
    docs = docs.drop(ids)
    source = docs.withColumn(ids, F.coalesce(F.col(text), F.lit("")).cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryEncoder(tokenizer)
        for batch in batches:
            coded = [encoder.encode(x.as_py()) for x in batch.column(batch.num_columns - 1)]
            rest = pa.RecordBatch.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1])
            yield _with_column(rest, ids, pa.array(coded, pa.binary()))

    return map_texts(source, run, source.schema)


def decode(coded: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for, special tokens included; null ids give an empty text."""
    coded = coded.drop(text)
    schema = coded.withColumn(text, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer)
        for batch in batches:
            texts = [decoder.decode(x.as_py() or b"") for x in batch.column(ids)]
            yield _with_column(batch, text, pa.array(texts, pa.string()))

    return map_texts(coded, run, schema)
