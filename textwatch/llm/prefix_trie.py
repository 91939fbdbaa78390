"""Trie of conversation prefixes, built and summed by van Emde Boas recursion.

Conversations that start with the same turns share the nodes of those turns. Each sequence of
turns is cut at half depth. The prefix up to the cut gets a name; equal upper halves become one
row, and the lower halves go on as a forest below that name. All halves, upper and lower, are cut
again in the next step, until each holds a single turn. Totals go the other way: at each cut,
those of the lower forests are added to all nodes on the upper half that they hang from. Both ways
take as many steps as the depth can be halved, and shared prefixes are handled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from textwatch.llm.storage import stored

#: Ids of conversations that end at one node are joined within ranges of so many ids first.
ID_RANGE = 256
_TOTALS = ["n_leaves", "saved_tokens"]


def _named_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation with its ``path``: name and last turn's bytes of every prefix, root first.

    A name combines the hashes of the prefix's turns, each with its position, so that a running
    aggregate over the ordered turns yields the names of all prefixes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text).cast("long")
    keys = turns.select("conv_id", "turn", role.alias("role"), size.alias("bytes"), *(F.xxhash64(F.lit(k), role, text).alias(f"key{k}") for k in (1, 2)))
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "key1", "key2")
    keys = keys.withColumn("depth", F.row_number().over(order))
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    half_names = (F.lpad(F.hex(F.bit_xor(F.xxhash64("depth", f"key{k}")).over(so_far)), 16, "0") for k in (1, 2))
    keys = keys.select("conv_id", F.struct("depth", F.unhex(F.concat(*half_names)).alias("name"), "bytes").alias("node"))
    if conversations is not None:
        keys = keys.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    root = F.struct(F.lit(0).alias("depth"), F.lit(bytes(16)).alias("name"), F.lit(0).cast("long").alias("bytes"))
    return keys.groupBy("conv_id").agg(F.concat(F.array(root), F.array_sort(F.collect_list("node"))).alias("path"))


def _end_digests(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order.

    The ids of a node are hashed one after the other as they stream by, since a node may have any number.
    """
    ends = paths.where("conv_id is not null").select(F.element_at("path", -1)["name"].alias("name"), "conv_id", F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    joined = ends.groupBy("name", "part").agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            names, digests = [], []
            for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
                if name == current:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        names.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], names=["name", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names=["name", "ends_sha256"])

    return joined.repartition("name").sortWithinPartitions("name", "part").select("name", "ids").mapInArrow(run, "name binary, ends_sha256 string")


def _cut(pieces: DataFrame, half: int) -> DataFrame:
    """Cut the paths of ``pieces`` after ``half`` nodes and merge equal ones.

    A piece is told by the name of its last node, which stands for all turns before it too.
    ``above`` is the name of the node that it hangs from.
    """
    upper = F.struct("above", F.slice("path", 1, half).alias("path"))
    lower = F.struct(F.get("path", F.lit(half - 1))["name"].alias("above"), F.slice("path", half + 1, F.greatest(F.size("path") - half, F.lit(0))).alias("path"))
    halves = pieces.select(F.explode(F.array(upper, lower)).alias("piece"), "n_convs", "conv_id").where(F.size("piece.path") > 0)
    # A piece's path follows from its last name, so any of the equal ones will do.
    merged = halves.groupBy(F.element_at("piece.path", -1)["name"].alias("last"))
    merged = merged.agg(F.any_value("piece").alias("piece"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return merged.select("piece.above", "piece.path", "n_convs", "conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    their number, null first; equal numbers by role and then by a hash of the text. A null role
    or text is empty; repeated rows are turns of their own. Rows without a conv_id are one
    conversation, which ends_sha256 leaves out. ``conversations`` (conv_id) may add
    ones without turns. Without any conversation, the result is empty.

    Columns: conv_id, the smallest of those that start with the prefix; depth, its turns;
    parent_conv_id, conv_id of the prefix one turn shorter; n_convs; n_children; n_leaves, the
    prefixes below or at this one that no conversation continues; saved_tokens, the bytes of text
    that need not be processed again when each prefix in the subtree is processed once;
    ends_sha256, digest of the ids that end here. One conversation's names (24 bytes a turn)
    are one value of a row; its texts are not.
    """
    paths = stored(_named_prefixes(turns, conversations), "trie")
    longest = paths.agg(F.max(F.size("path"))).first()[0] or 1

    pieces = paths.select(F.lit(None).cast("binary").alias("above"), "path", F.lit(1).cast("long").alias("n_convs"), "conv_id")
    halves = [2**k for k in reversed(range((longest - 1).bit_length()))]
    uppers = {}
    for half in halves:
        pieces = stored(_cut(pieces, half), "trie")
        uppers[half] = pieces.where(F.size("path") == half).select(F.element_at("path", -1)["name"].alias("above"), F.col("path.name").alias("names"))
    if not halves:
        pieces = pieces.groupBy("above", "path").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = pieces.select(F.col("path")[0]["name"].alias("name"), "above", F.col("path")[0]["depth"].alias("depth"), F.col("path")[0]["bytes"].alias("bytes"), "n_convs", "conv_id")
    children = nodes.groupBy(F.col("above").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(nodes, "trie")

    own = [(F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")]
    totals = nodes.select("name", "above", "depth", *own)
    sums = [F.sum(c).alias(c) for c in _TOTALS]
    for half in reversed(halves):
        # Forests of this height start just below the cuts, which lie at odd multiples of it.
        tops = totals.where(F.pmod(F.col("depth"), F.lit(2 * half)) == half)
        below = tops.groupBy("above").agg(*sums)
        grafts = uppers[half].join(below, "above").select(F.explode("names").alias("name"), *_TOTALS).groupBy("name").agg(*sums)
        both = totals.join(grafts.toDF("name", *(f"more_{c}" for c in _TOTALS)), "name", "left")
        totals = both.select("name", "above", "depth", *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in _TOTALS))
        totals = stored(totals, "trie")

    found = nodes.join(totals.select("name", *_TOTALS), "name").join(_end_digests(paths), "name", "left")
    found = stored(found, "trie")
    parents = nodes.select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256(b"").hexdigest()
    return found.join(parents, "above", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", *_TOTALS, F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")
    )
