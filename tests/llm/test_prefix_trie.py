import hashlib
import random

import pytest

from textwatch.llm.prefix_trie import prefix_trie


def brute_force(sequences):
    """All rows of the trie, from a dictionary of conversations with their (role, text) turns."""
    members = {}
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}

    def saved(p):
        return (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0) + sum(map(saved, children[p]))

    def leaves(p):
        return sum(map(leaves, children[p])) or 1

    rows = []
    for p, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(p))
        parent = min(members[p[:-1]]) if p else None
        rows.append((min(convs), len(p), parent, len(convs), len(children[p]), leaves(p), saved(p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def result(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("longest", [1, 9, 40])
def test_trie_equals_brute_force(spark, longest):
    # Chat turns made up for this test.
    rng = random.Random(longest)
    sequences = {}
    for conv in range(120):
        start = sequences[rng.randrange(conv)] if conv and rng.random() < 0.7 else []
        start = start[: rng.randrange(longest + 1)]
        sequences[conv * 7] = sequences[conv] = start + [(rng.choice(["user", "bot"]), rng.choice(["", "hi", "né", "日本"])) for _ in range(rng.randrange(longest + 1 - len(start)))]
    # One conversation has many copies, and one text is long.
    sequences |= {5000 + k: [("user", "again")] * min(longest, 6) for k in range(600)}
    sequences[1] = [("user", "long " * 200_000)]
    rows = [(c, at * 10 - 20, *turn, "x") for c, turns in sequences.items() for at, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    assert result(prefix_trie(turns, ids)) == brute_force(sequences)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "a"), (2, 6, "user", ""), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = result(prefix_trie(turns.where("conv_id is not null")))
    assert found == brute_force({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a"), ("user", "")]})
    assert prefix_trie(turns).where("depth = 0").first()["n_convs"] == 3
    assert prefix_trie(turns.limit(0)).count() == 0
    assert result(prefix_trie(turns.limit(0), turns.select("conv_id").where("conv_id = 2"))) == brute_force({2: []})
