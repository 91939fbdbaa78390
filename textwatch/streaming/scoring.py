"""Scoring submitted reviews as they arrive.

The model is loaded once per run on the driver and its stages are applied to each
micro-batch by Spark (stateless). Results go to a Parquet file sink, whose commit log
under the checkpoint makes the output exactly-once: after a stop, the query resumes from
its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwatch.functions.text import is_blank
from textwatch.operators.model import TextModel, score_verdicts
from textwatch.sources.streams import read_table_stream, run_available


def score_stream(
    spark: SparkSession,
    requests: DataFrame,
    model_path: str,
    out_dir: str,
    checkpoint_dir: str,
) -> None:
    """Score a stream of requests into ``out_dir``; runs until the input is drained."""
    model = TextModel.load(model_path, spark)
    rows = requests.where(~is_blank("text")).select("request_id", "received_at", "text")
    scored = score_verdicts(model, rows).select("request_id", "received_at", "p_truthful", "p_deceptive", "verdict")
    query = (
        scored.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def score_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the requests table through the saved review model; returns the sink table."""
    from textwatch.plans.reviews import review_model
    from textwatch.session import fresh_dir

    path, _ = review_model(spark, data_dir)
    run = fresh_dir(spark, "score_stream")
    out, cp = out_dir or f"{run}/out", checkpoint_dir or f"{run}/checkpoint"
    score_stream(spark, read_table_stream(spark, data_dir, "requests"), path, out, cp)
    return spark.read.parquet(out).select("request_id", "received_at", "p_truthful", "p_deceptive", F.col("verdict"))
