"""The corpus pipeline: documents in, token ids for training out.

Each stage takes the documents that the one before kept and decides on all of them. Stages but
the last return the columns of ``documents``. ``run`` applies them in order and stores what
each returns, so that a lost executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from textwatch.llm import bpe, decontamination, jaccard_join, quality, secret_scan
from textwatch.llm.keyed_rows import split_by_keys, without_keys
from textwatch.llm.queries import tokenizer_path
from textwatch.llm.storage import stored
from textwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    # Columns that aren't measured are kept apart, whatever their names.
    others = [c for c in docs.columns if c not in ("lang", "text")]
    packed = docs.select("lang", "text", F.struct(*others).alias("document"))
    measured = stored(quality.measure(packed, tokenizer_path()), "pipeline")
    return quality.judge(measured).where("kept").select("lang", "text", "document.*").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones.

    Rows go by a hash of doc_id and text, so that null and shared ids are told apart; of equal
    rows, one stays. Null texts and texts without words are like no other.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = jaccard_join.similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"))
    classes = stored(classes.groupBy(F.col("doc_id").alias("_row")).agg(F.min("class_id").alias("first"), F.count("*").alias("n")), "pipeline")
    listed = classes.where("_row <> first or n > 1").select("_row")
    rest, alone = split_by_keys(keyed, listed, "_row")
    # Most of the rest goes. Only the texts that stay are shuffled, to leave one of equal rows.
    staying = stored(split_by_keys(classes.where("_row = first").select("_row"), listed, "_row")[0], "pipeline")
    rest = split_by_keys(rest, staying, "_row")[0].join(staying, "_row", "left_semi").dropDuplicates(["_row"])
    return alone.select(docs.columns).union(rest.select(docs.columns))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; those with a null doc_id or text stay."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return without_keys(docs, stored(leaks.select("doc_id").distinct(), "pipeline"), "doc_id")


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take secrets out of the texts; every document stays, null texts as they are."""
    redacted = secret_scan.redact_secrets(docs, tokenizer_path())
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; returns doc_id, lang, source, n_tokens and the ids, none for a null text."""
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_path())
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("secret scans", secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
