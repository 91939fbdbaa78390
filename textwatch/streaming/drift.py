"""The daily drift check as a stream.

The baseline is frozen beforehand and stored. The stream keeps counts per (day, feature, value)
as state under a watermark on ``received_at``; append mode emits a day's counts once, when the watermark passes the day's end. ``foreachBatch`` then compares the closed
days with the baseline using the batch drift operators on those counts and writes the batch's
rows under its batch id, so a rerun batch replaces its own output (exactly-once). State is per
open day, so it is bounded by the lateness allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwatch.functions.dates import utc_day
from textwatch.operators.baseline import drift_from_baseline, feature_rows
from textwatch.plans.monitoring import CATEGORICAL_FEATURES, DRIFT_COLUMNS, NUMERIC_FEATURES, stored_baseline
from textwatch.session import fresh_dir
from textwatch.sources import versioned
from textwatch.sources.streams import read_table_stream, run_available
from textwatch.sources.tables import read_table


def day_counts(requests: DataFrame, lateness: str = "0 seconds") -> DataFrame:
    """Streaming per-(day, feature, value) counts, emitted once per closed day."""
    features = requests.select("received_at", F.length("text").alias("text_length"), "rating", "nightly_rate", "channel")
    rows = feature_rows(features.withWatermark("received_at", lateness), NUMERIC_FEATURES, CATEGORICAL_FEATURES, "received_at")
    return rows.groupBy(F.window("received_at", "1 day").alias("w"), "feature", "number", "category").agg(F.count(F.lit(1)).alias("n"))


def drift_stream(spark: SparkSession, requests: DataFrame, baseline: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str = "0 seconds") -> None:
    """Run the daily drift check on a request stream against a stored baseline.

    Rows that arrive in a later micro-batch than rows newer by more than ``lateness`` may miss
    their day; rows of one micro-batch may come in any order.
    """

    def close_days(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(utc_day("w.start").alias("day"), "feature", "number", "category", "n").persist()
        try:
            drifted = drift_from_baseline(baseline, counts, "day").select("day", "feature", *DRIFT_COLUMNS)
            versioned.write_version(drifted, out_dir, batch_id)
        finally:
            counts.unpersist()

    query = (
        day_counts(requests, lateness)
        .writeStream.outputMode("append")
        .foreachBatch(close_days)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return versioned.slices(spark, out_dir)


def end_marker(requests: DataFrame) -> DataFrame:
    """One row two days after the last request, all else null.

    A watermark closes a day only when something later arrives. After this row every day of the
    table is closed; its own day stays open, so it is never reported.
    """
    last = requests.agg((F.max("received_at") + F.expr("INTERVAL 2 DAYS")).alias("received_at"))
    others = {f.name: F.lit(None).cast(f.dataType) for f in requests.schema if f.name != "received_at"}
    return last.withColumns(others).select(*requests.columns)


def drift_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily drift check over the requests table, read as a stream to its end.

    All files are one micro-batch, so no row is late whatever order they come in.
    """
    requests = read_table(spark, data_dir, "requests")
    run = fresh_dir(spark, "drift_stream")
    end_marker(requests).write.parquet(f"{run}/end")
    stream = read_table_stream(spark, data_dir, "requests").unionByName(spark.readStream.schema(requests.schema).parquet(f"{run}/end"))
    drift_stream(spark, stream, stored_baseline(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return read_results(spark, f"{run}/out")
