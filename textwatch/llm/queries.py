"""Corpus jobs over a folder of Parquet tables, each returning one row per document, page or pair.

Tokeniser files are read from the folder that TOKENIZER_DIR names; every worker needs it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from textwatch.llm import bpe, clustering, decontamination, html_text, jaccard_join, pii, quality, secret_scan, sharding, toxicity, warc
from textwatch.session import fresh_dir
from textwatch.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, repeat and token figures of every document, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return quality.quality_report(docs, tokenizer_path())


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts by kind and a digest of the patterns' matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, tokenizer_path())
    kind = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    patterns = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", kind("assign"), kind("access"), kind("hex"), kind("random"),
        F.sha2(secret_scan.joined_spans(patterns), 256).alias("base_sha256"),
        secret_scan.joined_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, tokenizer_path()).drop("text")
    return bpe.decode(coded, tokenizer_path()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document under the five-word Jaccard join."""
    return jaccard_join.similar_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


#: Bytes of text in a shard, at most.
SHARD_BYTES = 64 * 2**20


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read_table(spark, sf_dir, "documents").select("doc_id", "text"), SHARD_BYTES)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    model = toxicity.fit_sample(toxicity.training_sample(docs, labels))
    scored = toxicity.score(docs, model).withColumns({"held_out": held_out, "predicted": (F.col("score") >= toxicity.TOXIC_FROM).cast("int")})
    return scored.select("doc_id", "held_out", "score", "predicted", "n_toxic_sentences", "worst_start", "worst_end")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the work folder and read their records back."""
    manifest = warc.write_archives(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"), fresh_dir(spark, "warc"))
    return warc.read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    texts = html_text.extract_text(pages, html_text.fit_labeller(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind and a digest of the patterns' matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_sample(docs))
    count = lambda name: F.size(F.filter("patterns", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    order = F.array(*map(F.lit, pii.KINDS))
    ranked = F.array_sort(F.transform(F.concat("patterns", "added"), lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(secret_scan.joined_spans(F.col("patterns")), 256).alias("base_sha256"),
        secret_scan.joined_spans(ranked).alias("spans"), F.size("added").cast("long").alias("n_added"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with its distance and the inertia of the clusters."""
    return clustering.cluster_vectors(read_table(spark, sf_dir, "embeddings"))
