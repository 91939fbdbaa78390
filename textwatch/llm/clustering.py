"""Centroid clustering of integer vectors (k-means), with a vantage-point tree over the centroids.

In each round, the driver builds a tree of the current centroids and sends it to every executor.
Each vector searches it best-first: it always opens the branch that may hold the nearest centroid
by the triangle inequality, and stops once no open branch reaches as near as the best found. A
branch that may just tie is still opened, and distances are compared as integers, so the result
is exactly that of comparing with all centroids. Executors return sums and counts; only those of
the centroids themselves reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from textwatch.llm.storage import stored

#: Components up to this size give squared distances that fit 64 bits, at 64 components.
MAX_COMPONENT = 2**27
#: A batch is searched in slices with so many bounds of open branches at once.
OPEN_BOUNDS = 4_000_000


@dataclass(frozen=True)
class VantageTree:
    """Nodes with one centroid each; a node's children split the rest by distance to it."""

    centroids: np.ndarray
    #: Centroid of each node; the nodes of its near and far child, or -1.
    point: np.ndarray
    children: np.ndarray
    #: Least and greatest distance of each child's centroids to the node's own.
    reach: np.ndarray


def build_tree(centroids: np.ndarray) -> VantageTree:
    """A tree over the rows of an integer matrix."""
    point, children, reach = [], [], []

    def add(members: np.ndarray) -> int:
        node = len(point)
        point.append(members[0])
        children.append([-1, -1])
        reach.append([[0.0, 0.0], [0.0, 0.0]])
        rest = members[1:]
        if len(rest):
            distance = np.sqrt(((centroids[rest] - centroids[members[0]]) ** 2).sum(axis=1).astype(np.float64))
            order = np.argsort(distance, kind="stable")
            for side, part in enumerate(np.array_split(order, 2)):
                if len(part):
                    reach[node][side] = [distance[part].min(), distance[part].max()]
                    children[node][side] = add(rest[part])
        return node

    if len(centroids):
        add(np.arange(len(centroids)))
    return VantageTree(centroids, np.array(point, dtype=np.int64), np.array(children, dtype=np.int64).reshape(-1, 2), np.array(reach).reshape(-1, 2, 2))


def nearest(tree: VantageTree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each row; ties go to the lower number.

    All rows search at once, each along its own order of branches.
    """
    best = np.full(len(vectors), len(tree.centroids), dtype=np.int64)
    least = np.full(len(vectors), np.iinfo(np.int64).max)
    bounds = np.full((len(vectors), len(tree.point)), np.inf)
    bounds[:, 0] = 0
    active = np.arange(len(vectors))
    while len(active):
        node = bounds[active].argmin(axis=1)
        bound = bounds[active, node]
        # Rounding must not close a branch that ties, so bounds count as a little smaller.
        open_ = bound * (1 - 1e-9) - 1e-6 <= np.sqrt(least[active].astype(np.float64))
        open_ &= np.isfinite(bound)
        active, node, bound = active[open_], node[open_], bound[open_]
        bounds[active, node] = np.inf
        found = tree.point[node]
        squared = ((vectors[active] - tree.centroids[found]) ** 2).sum(axis=1)
        better = (squared < least[active]) | ((squared == least[active]) & (found < best[active]))
        best[active[better]], least[active[better]] = found[better], squared[better]
        distance = np.sqrt(squared.astype(np.float64))
        for side in range(2):
            child = tree.children[node, side]
            has = child >= 0
            low, high = tree.reach[node[has], side].T
            nearest_possible = np.maximum(bound[has], np.maximum(low - distance[has], distance[has] - high))
            bounds[active[has], child[has]] = nearest_possible
    return best, least


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _assigned(tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    step = max(1, OPEN_BOUNDS // len(tree.point))
    parts = [nearest(tree, vectors[k : k + step]) for k in range(0, len(vectors), step)]
    return tuple(np.concatenate(x) for x in zip(*parts))


def _cluster_sums(shared):
    """Per task and cluster: the sums of its vectors' components, and their number behind them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        sums = np.zeros((len(tree.centroids), tree.centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                cluster, _ = _assigned(tree, vectors)
                np.add.at(sums, cluster, np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(sums[:, -1])
        columns = [pa.array(at.astype(np.int32)), pa.array(sums[at].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "sums"])

    return run


def _assignments(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = _assigned(shared.value, _matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored means of their vectors; empty ones stay."""
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast(build_tree(centroids))
    parts = vectors.select("vector").mapInArrow(_cluster_sums(shared), "cluster int, sums array<long>")
    # One row per cluster and component comes back, as many numbers as the centroids have.
    sums = parts.select("cluster", F.posexplode("sums").alias("at", "value"))
    rows = sums.groupBy("cluster", "at").agg(F.sum("value").alias("value")).collect()
    shared.unpersist()
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for r in rows:
        totals[r["cluster"], r["at"]] = r["value"]
    sizes = totals[:, -1:]
    return np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)


def scaled_vector(embedding: Column, size: int, scale: int) -> Column:
    """Components times ``scale``, rounded down to integers; null for vectors that can't be compared.

    These have another number of components, or one that is null, not finite or too large.
    """
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MAX_COMPONENT, F.lit(False)))
    return F.when((F.size(embedding) == size) & usable, scaled.cast("array<int>"))


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Columns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256), one row per usable vector.

    ``embeddings`` has vec_id and embedding; other columns are ignored. Rows with a null or
    unusable embedding (see ``scaled_vector``) are left out; repeated rows each count. The first
    centroids are the vectors whose ids, after ``seed:``, have the smallest SHA-256 hashes;
    if there are fewer vectors, there are fewer clusters. Without any, the result is empty.
    ``distance`` is squared, and both inertias are its sums.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select("vec_id", scaled_vector(F.col("embedding"), size, scale).alias("vector"))
    vectors = stored(vectors.where("vector is not null"), "clusters")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(rank, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids)

    shared = spark.sparkContext.broadcast(build_tree(centroids))
    assigned = stored(vectors.mapInArrow(_assignments(shared), "vec_id long, cluster int, distance long"), "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row per cluster, as many as the tree that was sent already.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    inertia = inertia.select("*", assigned.agg(F.sum("distance").alias("inertia")).scalar().alias("inertia"))
    return assigned.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
