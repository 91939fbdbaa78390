import pyarrow as pa

from textwatch.llm.batches import BATCH_BYTES, map_texts


def test_batches_end_by_size_and_lose_no_text(spark):
    texts = spark.range(0, 3000, 1, 1).selectExpr("IF(id = 7, repeat('x', 9000000), IF(id = 8, NULL, repeat('y', 5000))) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    rows = map_texts(texts, sizes, "n long, size long").collect()
    assert sum(r["n"] for r in rows) == 3000
    # Only the batch with the long text is larger.
    assert sorted(r["size"] > BATCH_BYTES + 100_000 for r in rows) == [False] * (len(rows) - 1) + [True]


def test_a_limit_of_the_session_stays(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "1000000")
    try:
        map_texts(spark.range(1), lambda batches: batches, "id long")
        assert spark.conf.get(name) == "1000000"
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
