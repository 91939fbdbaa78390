"""Picking rows by a list of keys without shuffling the rows that aren't listed.

The keys are hashed into a bitmap of bounded size, which every executor gets; each key sets a few
bits. A row with one of its bits not set is certainly not listed and stays where it is; only the
others are compared with the keys themselves. With more keys than the bitmap is made for, more rows
are compared, and the result stays exact.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

#: Bits of one piece of the bitmap, and pieces at most: 64 MB.
PIECE_BITS = 32_768
MOST_PIECES = 16_384
BITS_A_KEY = 32
#: Bits that a key sets, all in one piece. With three, one row in a thousand is compared needlessly.
BITS_SET = 3


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows that may be listed in ``keys``, rows that certainly aren't), by ``column``, which both have.

    Rows with a null key are never listed. The same ``keys`` divide any two tables alike: rows with
    equal keys are on the same side in both.
    """
    pieces = min(MOST_PIECES, 1 + keys.count() * BITS_A_KEY // PIECE_BITS)
    piece = F.pmod(F.xxhash64(column), F.lit(pieces)).alias("piece")
    places = F.array(*(F.pmod(F.xxhash64(column, F.lit(k)), F.lit(PIECE_BITS)).cast("int") for k in range(BITS_SET))).alias("places")
    set_bits = keys.where(F.col(column).isNotNull()).select(piece, F.explode(places).alias("place"))
    bitmap = set_bits.groupBy("piece").agg(F.bitmap_construct_agg("place").alias("bits"))
    # The rows' own columns are kept apart, whatever their names.
    marked = rows.select(F.struct("*").alias("row"), piece, places).join(F.broadcast(bitmap), "piece", "left")

    def is_set(place):
        byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1

    found = reduce(and_, (is_set(F.col("places")[k]) for k in range(BITS_SET)))
    listed = F.coalesce(found, F.lit(False)) & F.col("row")[column].isNotNull()
    return marked.where(listed).select("row.*"), marked.where(~listed).select("row.*")


def without_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose key is not in ``keys``; those with a null key stay."""
    maybe, others = split_by_keys(rows, keys, column)
    return others.union(maybe.join(keys.select(column), column, "left_anti").select(rows.columns))
