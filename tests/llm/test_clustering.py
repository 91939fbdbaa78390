import hashlib
import math

import numpy as np
import pytest

from textwatch.llm.clustering import build_tree, cluster_vectors, nearest


@pytest.mark.parametrize("n, spread", [(1, 3), (2, 3), (16, 3), (200, 2), (200, 1000)])
def test_tree_search_equals_comparing_with_all(n, spread):
    rng = np.random.default_rng(n)
    centroids = rng.integers(-spread, spread + 1, (n, 5))
    vectors = rng.integers(-spread, spread + 1, (500, 5))
    squared = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = nearest(build_tree(centroids), vectors)
    # argmin takes the first of equally near centroids.
    assert (cluster == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def brute_force(rows, clusters, rounds, size):
    """Plain Python version of the clustering."""
    kept = []
    for key, vector in rows:
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((key, [math.floor(64 * x) for x in vector]))
    ranked = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in ranked[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of = lambda c: sum(d for d, k in found if k == c)
    return sorted((key, c, d, of(c), sum(d for d, _ in found), sha[c]) for (key, _), (d, c) in zip(kept, found))


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(k, [float(x) for x in np.round(rng.normal(k % 5, 0.2, 4), 1)]) for k in range(300)]
    # A third of the rows are one vector; the rest can't be compared, apart from a repeated row.
    rows += [(1000 + k, [0.5, 0.5, 0.5, 0.5]) for k in range(150)]
    rows += [(2000, None), (2001, []), (2002, [1.0, 2.0]), (2003, [1.0, None, 0.0, 0.0]), (2004, [math.nan, 0.0, 0.0, 0.0]), (2005, [math.inf, 0.0, 0.0, 0.0]), rows[7]]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(table.repartition(7), clusters=6, size=4)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 6, 3, 4)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cluster_vectors(table, size=2).collect())) == brute_force([(1, [0.0, 1.0]), (2, [1.0, 0.0])], 16, 3, 2)
    assert cluster_vectors(table.limit(0), size=2).count() == 0
