import numpy as np
import pytest
from pyspark.sql import functions as F

from textwatch.operators import features as feat, model as model_operators
from textwatch.operators.model import TextModel, fit_text_classifier, score_verdicts


def test_two_word_example(spark):
    train = spark.createDataFrame([("amazing", 1), ("broken", 0)], "text string, label int")
    model = fit_text_classifier(train, feat.FeatureSpec(feat.TermSpec(stop_words=()), 20_000))
    weights = dict(zip(model.vocabulary, model.lr.coefficients.toArray()))
    assert weights["amazing"] == pytest.approx(0.401058, abs=1e-4)
    assert weights["broken"] == pytest.approx(-0.401058, abs=1e-4)
    assert model.lr.intercept == pytest.approx(0.0, abs=1e-4)
    test = spark.createDataFrame([(1, "amazing"), (2, "broken"), (3, "unheard words")], "id long, text string")
    got = {r["id"]: r for r in score_verdicts(model, test).collect()}
    assert got[1]["p_deceptive"] == pytest.approx(0.599, abs=1e-3)
    assert got[1]["verdict"] == "Deceptive / Fake"
    assert got[2]["p_deceptive"] == pytest.approx(0.401, abs=1e-3)
    assert got[2]["verdict"] == "Truthful / Real"
    assert got[3]["p_deceptive"] == pytest.approx(0.5, abs=1e-3)


def test_one_class_raises(spark):
    train = spark.createDataFrame([("amazing", 1), ("great", 1)], "text string, label int")
    with pytest.raises(ValueError):
        fit_text_classifier(train)


def test_fit_takes_the_idf_from_term_vectors(spark, monkeypatch):
    # Texts made up for the test.
    train = spark.createDataFrame([("clean clean room", 1), ("clean lobby", 0), ("noisy room", 0), ("", 1)], "text string, label int")
    terms = feat.add_terms(train)
    expected = {r["term"]: r["idf"] for r in feat.idf_table(terms, feat.build_vocabulary(terms)).collect()}
    passes, explode = [], feat.explode_terms
    monkeypatch.setattr(feat, "explode_terms", lambda *args, **kwargs: passes.append(1) or explode(*args, **kwargs))
    model = fit_text_classifier(train)
    assert len(passes) == 1
    assert dict(zip(model.vocabulary, model.idf)) == pytest.approx(expected)


def test_fit_gives_every_core_equally_many_partitions():
    assert [model_operators.fit_partitions(n, 8) for n in (0, 1, 50_000, 50_001, 195_000, 400_001)] == [1, 1, 1, 8, 8, 16]


def test_fit_reaches_the_optimum_and_round_trips(spark, small_dir, tmp_path):
    from textwatch.plans.reviews import train_rows

    train = train_rows(spark, small_dir).select("text", "label")
    model = fit_text_classifier(train)
    # Optimality: gradient of sum(log-loss) + 0.5 |w|^2 is ~0 at the fitted weights.
    featurize = model.pipeline.stages[:-1]
    rows = train.withColumn("_text", F.col("text"))
    for stage in featurize:
        rows = stage.transform(rows)
    data = rows.select("_features", "label").collect()
    x = np.zeros((len(data), len(model.vocabulary)))
    y = np.array([r["label"] for r in data], dtype=float)
    for i, r in enumerate(data):
        x[i, r["_features"].indices] = r["_features"].values
    w, b = model.lr.coefficients.toArray(), model.lr.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    assert np.abs(x.T @ (p - y) + w).max() < 1e-3
    assert abs((p - y).sum()) < 1e-3
    path = str(tmp_path / "model")
    model.save(path)
    loaded = TextModel.load(path, spark)
    assert loaded.classes == model.classes
    # Review texts made up for the test.
    test = spark.createDataFrame([(1, "clean room, friendly staff"), (2, None), (3, "")], "id long, text string")
    a = {r["id"]: r["p"] for r in model.class_probability(test, 1).collect()}
    b2 = {r["id"]: r["p"] for r in loaded.class_probability(test, 1).collect()}
    assert a == b2


def test_multinomial_fit_reaches_the_optimum(spark, small_dir):
    from textwatch.operators.split import assign_split
    from textwatch.sources.tables import read_table

    rows = read_table(spark, small_dir, "reviews").where("text IS NOT NULL AND deceptive IS NOT NULL AND polarity IS NOT NULL")
    rows = rows.select("review_id", "text", F.concat(F.lower("polarity"), F.lit("_"), F.lower("deceptive")).alias("label"))
    train = assign_split(rows, "review_id", "label").where("split = 'train'").select("text", "label")
    model = fit_text_classifier(train)
    assert len(model.classes) == 4 and model.classes == sorted(model.classes)
    feats = train.withColumn("_text", F.col("text"))
    for stage in model.pipeline.stages[:-1]:
        feats = stage.transform(feats)
    data = feats.select("_features", "label").collect()
    x = np.zeros((len(data), len(model.vocabulary)))
    for i, r in enumerate(data):
        x[i, r["_features"].indices] = r["_features"].values
    y = np.zeros((len(data), 4))
    for i, r in enumerate(data):
        y[i, model.classes.index(r["label"])] = 1.0
    w = model.lr.coefficientMatrix.toArray()
    b = model.lr.interceptVector.toArray()
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    grad_w = (p - y).T @ x + w
    grad_b = (p - y).sum(axis=0)
    assert np.abs(grad_w).max() < 1e-3
    assert np.abs(grad_b).max() < 1e-3
