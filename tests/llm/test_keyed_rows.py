import pytest

from textwatch.llm import keyed_rows


@pytest.mark.parametrize("pieces", [1, 16_384])
def test_rows_are_picked_exactly(spark, monkeypatch, pieces):
    # With a single piece, most bits are set, and many rows that aren't listed are compared too.
    monkeypatch.setattr(keyed_rows, "MOST_PIECES", pieces)
    rows = spark.createDataFrame([(k if k % 50 else None, "x" * (k % 3)) for k in range(20_000)], "doc_id long, _slot string")
    keys = spark.createDataFrame([(k,) for k in range(0, 60_000, 3)] + [(None,), (3,)], "doc_id long")
    maybe, others = keyed_rows.split_by_keys(rows, keys, "doc_id")
    found = {r["doc_id"] for r in maybe.collect()}
    assert found >= {k for k in range(20_000) if k % 3 == 0 and k % 50} and maybe.count() + others.count() == 20_000
    left = [r["doc_id"] for r in keyed_rows.without_keys(rows, keys, "doc_id").collect()]
    assert sorted(k for k in left if k is not None) == [k for k in range(20_000) if k % 3 and k % 50] and left.count(None) == 400
    assert keyed_rows.without_keys(rows, keys.limit(0), "doc_id").count() == 20_000


def test_few_rows_are_compared_needlessly(spark):
    maybe, _ = keyed_rows.split_by_keys(spark.range(100_000), spark.range(100_000, 120_000), "id")
    assert maybe.count() < 500
