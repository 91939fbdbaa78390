"""Laws that hold for any input, checked on generated samples."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textwatch.operators import drift
from textwatch.operators import features as feat
from textwatch.operators.split import split_sizes

SPARK_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.integers(min_value=-5, max_value=5).map(float), min_size=1, max_size=25)


def frame(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "value double")


@SPARK_SETTINGS
@given(xs=values)
def test_psi_of_a_sample_with_itself_is_zero(spark, xs):
    row = drift.psi_numeric(frame(spark, xs), frame(spark, xs), 4).first()
    assert row["psi"] == 0.0
    cat = drift.psi_categorical(frame(spark, xs), frame(spark, xs)).first()
    assert cat["psi"] == 0.0


@SPARK_SETTINGS
@given(a=values, b=values)
def test_ks_is_symmetric_and_psi_non_negative(spark, a, b):
    ab = drift.ks_two_sample(frame(spark, a), frame(spark, b)).first()
    ba = drift.ks_two_sample(frame(spark, b), frame(spark, a)).first()
    assert ab["d"] == ba["d"]
    assert math.isclose(ab["p"], ba["p"], rel_tol=1e-12, abs_tol=1e-15)
    assert 0.0 <= ab["p"] <= 1.0
    psi = drift.psi_numeric(frame(spark, a), frame(spark, b), 4).first()["psi"]
    assert psi is None or psi >= 0.0


@SPARK_SETTINGS
@given(texts=st.lists(st.text(alphabet="ab cé_1\t\n", max_size=30), min_size=1, max_size=8))
def test_tfidf_rows_have_unit_or_zero_norm(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    terms = feat.add_terms(df, "text", "terms", feat.TermSpec(stop_words=("c",)))
    vocab = feat.build_vocabulary(terms, 20_000)
    if vocab.isEmpty():
        return
    weights = feat.tfidf_long(terms, feat.idf_table(terms, vocab), ["id"])
    norms = weights.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    for r in norms:
        assert math.isclose(r["s"], 1.0, rel_tol=1e-9)


@settings(max_examples=200, deadline=None)
@given(counts=st.dictionaries(st.integers(0, 6), st.integers(2, 500), min_size=2, max_size=5), test_size=st.floats(0.05, 0.5))
def test_split_sizes_are_exact_and_proportional(counts, test_size):
    n = sum(counts.values())
    try:
        sizes = split_sizes(counts, test_size)
    except ValueError:
        return
    n_test = math.ceil(test_size * n)
    assert sum(t for t, _ in sizes.values()) == n - n_test
    for c, (tr, te) in sizes.items():
        assert tr + te == counts[c]
        assert abs(tr - counts[c] * (n - n_test) / n) < 1
