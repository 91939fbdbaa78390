import pytest
from pyspark.sql import functions as F
from pyspark.ml import PipelineModel

from textwatch.operators import features as feat

SPEC = feat.TermSpec(stop_words=("the", "was"))
DOCS = [(1, "The room was clean."), (2, "Clean, clean bed! Room"), (3, "the a")]


@pytest.fixture()
def terms(spark):
    df = spark.createDataFrame(DOCS, "row_id long, text string")
    return feat.add_terms(df, "text", "terms", SPEC)


def test_idf_smoothed_plus_one(terms):
    vocab = feat.build_vocabulary(terms, 20_000)
    idf = {r["term"]: r["idf"] for r in feat.idf_table(terms, vocab).collect()}
    assert idf["clean"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["room"] == pytest.approx(1.287682, abs=1e-6)
    for t in ("bed", "room clean", "clean clean", "clean bed", "bed room"):
        assert idf[t] == pytest.approx(1.693147, abs=1e-6)


def test_tfidf_weights(terms):
    vocab = feat.build_vocabulary(terms, 20_000)
    idf = feat.idf_table(terms, vocab)
    got = {(r["row_id"], r["term"]): r["weight"] for r in feat.tfidf_long(terms, idf, ["row_id"]).collect()}
    assert got[(1, "clean")] == pytest.approx(0.517856, abs=1e-6)
    assert got[(1, "room clean")] == pytest.approx(0.680919, abs=1e-6)
    assert got[(2, "clean")] == pytest.approx(0.579391, abs=1e-6)
    assert got[(2, "room")] == pytest.approx(0.289695, abs=1e-6)
    assert got[(2, "bed")] == pytest.approx(0.380914, abs=1e-6)
    assert not any(k[0] == 3 for k in got)


def test_vocabulary_cap_breaks_ties_by_term(terms):
    vocab = feat.build_vocabulary(terms, 3).orderBy("term_index").collect()
    assert [r["term"] for r in vocab] == ["bed", "clean", "room"]
    assert [r["term_index"] for r in vocab] == [0, 1, 2]


def test_long_form_equals_vector_form(spark, terms):
    vocab = feat.build_vocabulary(terms, 20_000)
    idf_rows = feat.idf_table(terms, vocab).collect()
    vocabulary = sorted(r["term"] for r in idf_rows)
    idf = {r["term"]: r["idf"] for r in idf_rows}
    stages = [feat.terms_stage(SPEC, "text"), *feat.vector_stages(vocabulary, [idf[t] for t in vocabulary])]
    vectors = PipelineModel(stages=stages).transform(spark.createDataFrame(DOCS, "row_id long, text string")).collect()
    long = {(r["row_id"], r["term"]): r["weight"] for r in feat.tfidf_long(terms, feat.idf_table(terms, vocab), ["row_id"]).collect()}
    for r in vectors:
        v = r["_features"]
        dense = {vocabulary[i]: x for i, x in zip(v.indices, v.values)}
        assert dense.keys() == {t for (rid, t) in long if rid == r["row_id"]}
        for t, x in dense.items():
            assert x == pytest.approx(long[(r["row_id"], t)], abs=1e-12)


def test_term_counts_repeat_repeated_rows(spark):
    df = spark.createDataFrame([(1, "good good bed"), (1, "good good bed"), (2, "nothing")], "k long, text string")
    t = feat.add_terms(df, "text", "terms", feat.TermSpec(stop_words=(), ngram_max=1))
    vocab = spark.createDataFrame([("good",), ("bed",)], "term string")
    got = sorted((r["k"], r["term"], r["n"]) for r in feat.term_counts(t, vocab, ["k"]).collect())
    assert got == [(1, "bed", 1), (1, "bed", 1), (1, "good", 2), (1, "good", 2)]


def test_approximate_vocabulary_bounds(spark, medium_dir):
    from textwatch.plans import reviews

    terms = reviews.train_terms(spark, medium_dir)
    exact = {r["term"]: r["occurrences"] for r in feat.term_occurrences(terms).collect()}
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[min(20_000, len(ranked)) - 1]
    approx = {r["term"]: r["est"] for r in feat.approx_vocabulary(terms, 20_000).collect()}
    assert 0 < len(approx) <= 20_000
    for t, est in approx.items():
        assert abs(est - exact[t]) <= 0.0001 * n
        assert exact[t] >= kth - 0.0002 * n
    for t, c in exact.items():
        if c > kth + 0.0002 * n:
            assert t in approx


def test_approximate_vocabulary_of_more_terms_than_it_tracks(spark):
    # 40 terms with 500 occurrences each among 20,000 that occur once, over 9 partitions.
    common = spark.range(20_000).select(F.concat(F.lit("common"), F.col("id") % 40).alias("t"))
    rare = spark.range(20_000).select(F.concat(F.lit("rare"), "id").alias("t"))
    terms = common.union(rare).repartition(9).select(F.array("t").alias("terms"))
    found = feat.approx_vocabulary(terms, 40, tracked=3_000).orderBy("term_index").collect()
    assert [r["term"] for r in found] == sorted(f"common{k}" for k in range(40))
    assert all(0 <= r["est"] - 500 <= 40_000 * 3.5 * 0.75 / 3_000 for r in found)
    assert feat.approx_vocabulary(terms.limit(0), 40).count() == 0
