"""Sharding by extendible hashing, in DataFrame functions only.

A shard is a prefix of the key's hash. It starts with no bits, and only shards above the byte
limit are split on another bit. Rows that agree in all bits can't be told apart by their hash;
if they exceed the limit together, they fill overflow pages instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window as W, functions as F

from textwatch.llm.storage import stored

HASH_BITS = 63
#: Sizes are first summed over cells of so many more bits than the shards would need if they were equal.
CELL_BITS = 6


def _depths(cells: DataFrame, key: str, bits: int, first: int, limit: int) -> DataFrame:
    """For each cell (``key``, its hash prefix of ``bits`` bits, with its bytes), the least depth
    from ``first`` on at which its shard fits; cells that never fit are missing."""
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(bits))))
    prefixes = prefixes.withColumn("prefix", F.expr(f"shiftright({key}, {bits} - depth)"))
    fitting = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit)
    return prefixes.join(fitting, ["depth", "prefix"]).groupBy(key).agg(F.min("depth").alias("depth"))


def _pages(rows: DataFrame, limit: int) -> DataFrame:
    """Number the overflow pages of rows that share a hash; none exceeds the limit.

    Rows of up to half the limit are laid end to end, and a page takes those that start within
    one half-limit; larger rows get a page each. Running sums are taken within each part in
    which the rows were stored, and then over the parts, so that no task sees a whole group.
    """
    half = limit // 2
    rows = rows.withColumns({
        "part": F.shiftright("row_id", 33),
        "small": F.when(F.col("bytes") <= half, F.col("bytes")).otherwise(0),
        "large": (F.col("bytes") > half).cast("long"),
    })
    parts = rows.groupBy("hash", "part").agg(F.sum("small").alias("smalls"), F.sum("large").alias("larges"))
    before = W.partitionBy("hash").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("hash", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("smalls", "larges")))
    within = W.partitionBy("hash", "part").orderBy("row_id").rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = rows.withColumns({"s": F.sum("small").over(within) - F.col("small"), "l": F.sum("large").over(within)})
    page = F.when(F.col("large") == 1, -(F.col("larges") + F.col("l"))).otherwise(F.floor((F.col("smalls") + F.col("s")) / max(half, 1)))
    return rows.join(parts, ["hash", "part"]).withColumn("page", page)


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns (``key``, shard, depth, bytes), one row per row of ``docs``.

    ``shard`` has the bits of the hash prefix, then ``+page`` for overflow pages (numbered from
    0, and from -1 downwards for pages of a single large row). The UTF-8 texts of a shard have
    at most ``limit`` bytes together, unless it is a single row which is larger itself. A null
    text has no bytes; null keys hash alike.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    hashed = F.xxhash64(F.col(key)).bitwiseAND(F.lit(2**HASH_BITS - 1))
    rows = stored(docs.select(F.col(key).alias("key"), hashed.alias("hash"), size.alias("bytes"), F.monotonically_increasing_id().alias("row_id")), "shards")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    bits = min(HASH_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + CELL_BITS)

    rows = rows.withColumn("cell", F.shiftright("hash", HASH_BITS - bits))
    cells = rows.groupBy("cell").agg(F.sum("bytes").alias("bytes"))
    directory = stored(cells.select("cell").join(_depths(cells, "cell", bits, 0, limit), "cell", "left"), "shards")
    rows = rows.join(directory, "cell").withColumn("page", F.lit(None).cast("long"))
    names = ["key", "hash", "depth", "page", "bytes"]
    found = rows.where("depth is not null").select(names)
    if not directory.where("depth is null").isEmpty():
        rest = rows.where("depth is null").drop("depth")
        hashes = rest.groupBy("hash").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        deeper = hashes.join(_depths(hashes, "hash", HASH_BITS, bits + 1, limit), "hash", "left")
        deeper = stored(deeper.select("hash", F.coalesce("depth", F.lit(HASH_BITS)).alias("depth"), (F.col("depth").isNull() & (F.col("n") > 1)).alias("overflows")), "shards")
        rest = rest.join(deeper, "hash")
        found = found.union(rest.where("not overflows").select(names)).union(_pages(rest.where("overflows").drop("page"), limit).select(names))
    prefix = F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), F.lit(1), F.col("depth"))
    shard = F.concat(prefix, F.coalesce(F.concat(F.lit("+"), F.col("page").cast("string")), F.lit("")))
    return found.select(F.col("key").alias(key), shard.alias("shard"), F.col("depth").cast("int").alias("depth"), "bytes")
