"""Keeping the current verdicts up to date as audits stream in.

``foreachBatch`` stores each micro-batch's new decisive audits as a slice numbered by the
batch id. Audits stored before are left out, so replays change nothing however late they
come, and the stream keeps no state of its own. A batch rerun after a failure replaces its
slice. The latest audit of a request wins whatever order they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textwatch.operators.verdicts import add_audits, public_columns, summarize
from textwatch.session import fresh_dir
from textwatch.sources import versioned
from textwatch.sources.streams import read_table_stream, run_available


def verdict_stream(audits: DataFrame, table_root: str, checkpoint_dir: str) -> None:
    """Add a stream of audits to the stored ones at ``table_root``."""
    query = (
        audits.writeStream.foreachBatch(lambda batch, batch_id: add_audits(batch, table_root, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def current_verdicts_stream(spark: SparkSession, data_dir: str, table_root: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the audits table into stored audits; returns the current verdict of each request."""
    run = fresh_dir(spark, "verdict_stream")
    root, cp = table_root or f"{run}/table", checkpoint_dir or f"{run}/checkpoint"
    verdict_stream(read_table_stream(spark, data_dir, "audits"), root, cp)
    table = versioned.slices(spark, root)
    if table is None:
        return spark.createDataFrame([], "request_id bigint, label int, audit_id bigint, audited_at timestamp, n_audits bigint, changed boolean")
    return public_columns(summarize(table))
