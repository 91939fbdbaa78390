"""Ingesting uploaded CSV files as they arrive.

Each micro-batch of uploads is parsed, typed and normalised exactly as in the batch
corpus job (every upload is handled on its own), then written as that batch's slice of
the corpus and of the quarantine. A batch rewrites its own slice when rerun, so restarts
neither lose nor repeat records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textwatch.operators import uploads as up
from textwatch.sources import versioned
from textwatch.sources.streams import read_table_stream, run_available


def ingest_stream(spark: SparkSession, uploads: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append parsed, labelled records of streamed uploads under ``out_dir``."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = up.parse_uploads(batch).persist()
        try:
            corpus, quarantine = up.upload_corpus(parsed)
            versioned.write_version(corpus, f"{out_dir}/corpus", batch_id)
            versioned.write_version(quarantine, f"{out_dir}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    query = (
        uploads.writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def ingest_upload_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the uploads table into the labelled upload corpus; returns the corpus."""
    from textwatch.session import fresh_dir

    run = fresh_dir(spark, "upload_stream")
    out, cp = out_dir or f"{run}/out", checkpoint_dir or f"{run}/checkpoint"
    ingest_stream(spark, read_table_stream(spark, data_dir, "uploads"), out, cp)
    return versioned.slices(spark, f"{out}/corpus").select("upload_id", "record_no", "text", "label", "text_column", "label_column")
