import os
import tempfile

from textwatch.sources import versioned
from textwatch.sources.streams import read_table_stream, run_available
from textwatch.sources.tables import ROWS_PER_TASK, spread


def test_versioned_table_reads_latest_committed(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-"), "table")
    assert versioned.latest(spark, root) is None
    versioned.write_version(spark.createDataFrame([(1,)], "x int"), root, 0)
    versioned.write_version(spark.createDataFrame([(2,)], "x int"), root, 3)
    # A version folder without a commit marker (an interrupted write) is ignored.
    os.makedirs(os.path.join(root, "v=7"))
    assert versioned.versions(spark, root) == [0, 3]
    assert versioned.latest(spark, root).first()["x"] == 2
    assert versioned.latest(spark, root, before=3).first()["x"] == 1
    # Rewriting a version replaces it.
    versioned.write_version(spark.createDataFrame([(5,)], "x int"), root, 3)
    assert [r["x"] for r in versioned.latest(spark, root).collect()] == [5]


def test_stream_of_a_table_stored_as_a_folder(spark):
    data = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([(i, f"t{i}") for i in range(5)], "k long, text string").write.parquet(os.path.join(data, "items.parquet"))
    out = os.path.join(data, "out")
    query = (
        read_table_stream(spark, data, "items")
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(data, "cp"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    assert sorted(r["k"] for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3, 4]


def test_many_rows_in_few_partitions_are_spread(spark):
    one = spark.range(0, 10, 1, 1)
    cores = spark.sparkContext.defaultParallelism
    assert spread(one).rdd.getNumPartitions() == cores
    assert spread(one, ROWS_PER_TASK * 3 * cores + 1).rdd.getNumPartitions() == 3 * cores + 1
