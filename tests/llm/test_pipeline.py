import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textwatch.llm.keyed_rows import split_by_keys


@pytest.fixture(scope="module")
def prose():
    rng = np.random.default_rng(5)
    stock = ["the river", "ran past", "our old house", "while people", "talked about", "their garden", "and then", "a storm came", "over quiet hills", "with rain", "for many days"]
    return lambda n: " ".join(str(rng.choice(stock)) + f" {rng.integers(10_000)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(20)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    """Documents with an extra column named like a figure of the quality rules."""
    docs = spark.createDataFrame([(k, t, "en", "web") for k, t in rows], "doc_id long, text string, lang string, source string")
    return docs.select("*", F.length("text").alias("n_chars"), F.lit(-1).alias("n_words"))


def ids(df):
    return sorted((r["doc_id"] is not None, r["doc_id"] or 0) for r in df.collect())


def test_quality_rules_keep_columns_and_clean_documents(spark, prose, folder):
    good = prose(60)
    docs = table(spark, [(1, good), (1, good), (None, prose(60)), (2, "too short"), (3, "again " * 400), (4, None), (5, "")])
    kept = corpus_pipeline.quality_rules(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [(False, 0), (True, 1), (True, 1)]
    assert {r["n_words"] for r in kept.collect()} == {-1}


def test_one_of_each_class_of_similar_documents_stays(spark, prose, folder):
    a, b, c, d = (prose(80) for _ in range(4))
    rows = [(k, a) for k in range(10, 40)] + [(40, a + " end"), (50, b), (50, b), (50, c), (None, d), (None, d), (60, None), (61, None), (62, "")]
    kept = corpus_pipeline.near_duplicates(spark, table(spark, rows), folder)
    texts = [r["text"] for r in kept.collect()]
    assert sum(t is not None and t.startswith(a) for t in texts) == 1
    assert [texts.count(t) for t in (b, c, d, None, "")] == [1, 1, 1, 2, 1]


def test_texts_of_copies_that_go_are_not_shuffled(spark, prose, folder, monkeypatch):
    looked_up = []

    def split(rows, keys, column):
        looked_up.append((rows.columns, split_by_keys(rows, keys, column)))
        return looked_up[-1][1]

    monkeypatch.setattr(corpus_pipeline, "split_by_keys", split)
    a, b = prose(80), prose(80)
    docs = table(spark, [(k, a) for k in range(200)] + [(500, b), (500, b)])
    assert corpus_pipeline.near_duplicates(spark, docs, folder).count() == 2
    texts = [maybe for columns, (maybe, _) in looked_up if "text" in columns][-1]
    assert 2 <= texts.count() <= 10


def test_documents_with_a_benchmark_item_go(spark, prose, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first()["text"]
    docs = table(spark, [(1, f"{prose(10)} {item} {prose(5)}"), (2, prose(40)), (None, prose(40)), (3, None), (4, "")])
    assert ids(corpus_pipeline.benchmark_leaks(spark, docs, folder)) == [(False, 0), (True, 2), (True, 3), (True, 4)]


def test_secrets_go_and_texts_are_encoded(spark, prose, folder):
    # The password is made up for this test.
    docs = table(spark, [(1, "password = hunter2hunter2hunter2 and more"), (2, None), (3, "")])
    clean = corpus_pipeline.secrets(spark, docs, folder)
    rows = {r["doc_id"]: r for r in clean.collect()}
    assert clean.columns == docs.columns and "hunter2" not in rows[1]["text"] and rows[1]["n_chars"] == len(rows[1]["text"]) and rows[2]["text"] is None
    coded = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.token_ids(spark, clean, folder).collect()}
    assert coded[1] > 3 and coded[3] == 0


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = table(spark, [(1, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
