"""Streams against their batch forms, including a restart from the checkpoint."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from textwatch.plans import monitoring, reviews
from textwatch.sources.streams import read_table_stream
from textwatch.sources.tables import read_table
from textwatch.streaming import drift as drift_stream
from textwatch.streaming import scoring
from textwatch.streaming import uploads as upload_stream


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_score_stream_equals_batch_and_survives_restart(spark, small_dir):
    path, _ = reviews.review_model(spark, small_dir)
    run = tempfile.mkdtemp(prefix="score-")
    out, cp = os.path.join(run, "out"), os.path.join(run, "cp")
    scoring.score_stream(spark, read_table_stream(spark, small_dir, "requests"), path, out, cp)
    first = _sorted(spark.read.parquet(out))
    # Restarting from the checkpoint with no new input adds nothing.
    scoring.score_stream(spark, read_table_stream(spark, small_dir, "requests"), path, out, cp)
    assert _sorted(spark.read.parquet(out)) == first
    assert first == _sorted(reviews.score_requests_batch(spark, small_dir))


def test_drift_stream_equals_batch(spark, small_dir):
    requests = read_table(spark, small_dir, "requests")
    run = tempfile.mkdtemp(prefix="drift-")
    source = os.path.join(run, "source")
    requests.write.parquet(os.path.join(source, "a"))
    # A heartbeat row two days after the last arrival closes the final day.
    last = requests.agg(F.max("received_at")).first()[0]
    beat = spark.createDataFrame([(last + dt.timedelta(days=2),)], "received_at timestamp")
    for f in requests.schema.fields:
        if f.name != "received_at":
            beat = beat.withColumn(f.name, F.lit(None).cast(f.dataType))
    beat.select(*requests.columns).write.parquet(os.path.join(source, "b"))
    stream = spark.readStream.schema(requests.schema).option("recursiveFileLookup", "true").parquet(source)
    baseline = monitoring.stored_baseline(spark, small_dir)
    out = os.path.join(run, "out")
    drift_stream.drift_stream(spark, stream, baseline, out, os.path.join(run, "cp"))
    cols = ["day", "feature", "psi", "n_baseline", "n_day", "n_out_of_range", "ks_d", "ks_p", "ks_method"]
    got = sorted(drift_stream.read_results(spark, out).select(*cols).collect())
    want = sorted(monitoring.drift_check_daily(spark, small_dir).select(*cols).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a["day"] == b["day"] and a["feature"] == b["feature"]
        assert (a["n_baseline"], a["n_day"], a["n_out_of_range"], a["ks_method"]) == (b["n_baseline"], b["n_day"], b["n_out_of_range"], b["ks_method"])
        for c in ("psi", "ks_d", "ks_p"):
            assert (a[c] is None) == (b[c] is None)
            if a[c] is not None:
                assert abs(a[c] - b[c]) <= 1e-9 * max(1.0, abs(b[c]))



def test_upload_stream_restart_adds_nothing(spark, small_dir):
    run = tempfile.mkdtemp(prefix="ingest-")
    out, cp = os.path.join(run, "out"), os.path.join(run, "cp")
    upload_stream.ingest_stream(spark, read_table_stream(spark, small_dir, "uploads"), out, cp)
    first = _sorted(spark.read.parquet(os.path.join(out, "corpus")).drop("batch"))
    upload_stream.ingest_stream(spark, read_table_stream(spark, small_dir, "uploads"), out, cp)
    assert _sorted(spark.read.parquet(os.path.join(out, "corpus")).drop("batch")) == first
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_drift_check_of_a_whole_table_reports_every_day(spark, small_dir):
    cols = ["day", "feature", "n_baseline", "n_day", "n_out_of_range", "ks_method"]
    streamed = drift_stream.drift_check_stream(spark, small_dir).select(*cols)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, monitoring.drift_check_daily(spark, small_dir).select(*cols).collect()))
