"""Jobs on the labelled review corpus: cleaning, splitting, features, training, scoring.

Every job takes the data folder holding the ``reviews`` (and, where scored, ``requests``)
tables. The corpus is the lenient one: rows with text and a label, the label lower-cased
and encoded 1 (deceptive) / 0 (truthful). The holdout is the exact stratified 80/20 split
keyed by ``review_id`` with seed 42.

A trained model is saved under the session's shared work folder and remembered for the
rest of the Spark application, so the jobs that score with "the review model" train it
once; the holdout split is likewise materialised once per application.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwatch.functions.dates import utc_day, utc_week
from textwatch.functions.sql import WHITESPACE_SQL, sql_list, sql_string
from textwatch.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from textwatch.functions.text import TOKEN_PATTERN, is_blank
from textwatch.operators import features as feat
from textwatch.operators.metrics import classification_report, confusion_cells
from textwatch.operators.model import TextModel, fit_text_classifier, model_terms, score_verdicts
from textwatch.operators.prepare import corpus_counts as count_corpus
from textwatch.operators.prepare import LABEL_VOCABULARIES, drop_incomplete, encode_labels, labeled_corpus, select_labeled
from textwatch.operators.split import MAX_CLASSES, assign_split, split_size_rows
from textwatch.session import fresh_dir, work_dir
from textwatch.sources.tables import read_table, spread, table_rows, table_stamp, task_count

TEST_SIZE = 0.2
SEED = 42


@dataclass(frozen=True)
class TrainParams:
    """Training parameters with the pipeline's defaults."""

    test_size: float = TEST_SIZE
    seed: int = SEED
    max_features: int = 20_000
    ngram_min: int = 1
    ngram_max: int = 2
    max_iter: int = 1000

    @property
    def spec(self) -> feat.FeatureSpec:
        return feat.FeatureSpec(feat.TermSpec(ngram_min=self.ngram_min, ngram_max=self.ngram_max), self.max_features)


# ---------------------------------------------------------------- corpus and split


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _corpus_and_counts(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> tuple[DataFrame, dict]:
    """The encoded corpus and its rows per class, from one aggregate over the raw labels."""
    raw = select_labeled(reviews(spark, data_dir), "text", "deceptive", keep=["review_id", *keep])
    rows = raw.groupBy(F.lower("label").alias("v")).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct labels")
    values = {r["v"]: r["count"] for r in rows}
    mapping = next((vocab for vocab in LABEL_VOCABULARIES if set(values) <= set(vocab)), None)
    if mapping is None:
        raise ValueError("review labels do not fit deceptive/truthful or fake/real")
    counts: dict = {}
    for v, c in values.items():
        counts[mapping[v]] = counts.get(mapping[v], 0) + c
    return encode_labels(raw, "label", mapping), counts


def review_corpus(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """``review_id, text, label`` with label 1 (deceptive) or 0 (truthful), and the columns of ``keep``."""
    return _corpus_and_counts(spark, data_dir, keep)[0]


_SPLITS: dict[tuple, DataFrame] = {}


def review_split(spark: SparkSession, data_dir: str, params: TrainParams = TrainParams()) -> DataFrame:
    """The corpus with a ``split`` column; unstratified when the corpus has one class.

    The split is deterministic, so it is materialised once per process (a reliable
    checkpoint in the session's checkpoint folder) and shared by the jobs that use it, until
    the reviews table changes.
    """
    key = (spark.sparkContext.applicationId, table_stamp(spark, data_dir, "reviews"), params.test_size, params.seed)
    if key not in _SPLITS:
        work_dir(spark)
        corpus, counts = _corpus_and_counts(spark, data_dir)
        label = "label" if len(counts) > 1 else None
        split = assign_split(corpus, "review_id", label, params.test_size, params.seed, counts=counts)
        _SPLITS[key] = split.repartition(task_count(spark, sum(counts.values()))).checkpoint(eager=True)
    return _SPLITS[key]


def train_rows(spark: SparkSession, data_dir: str, params: TrainParams = TrainParams()) -> DataFrame:
    return review_split(spark, data_dir, params).where(F.col("split") == "train")


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the review table, rows of the labelled corpus, distinct labels."""
    return count_corpus(reviews(spark, data_dir), "text", "deceptive")


def select_labeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews projected to text and raw label, rows missing either dropped."""
    return select_labeled(reviews(spark, data_dir), "text", "deceptive", keep=["review_id"])


def drop_incomplete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a value (not null, not NaN) in every column."""
    return drop_incomplete(reviews(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-class train and test sizes of the stratified holdout."""
    rows = split_size_rows(review_corpus(spark, data_dir), "label", TEST_SIZE)
    schema = "label int, n bigint, n_train bigint, n_test bigint"
    return spark.createDataFrame([(int(c), n, a, b) for c, n, a, b in rows], schema)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row with its side of the stratified holdout."""
    return review_split(spark, data_dir).select("review_id", "text", F.col("label").cast("int"), "split")


def shuffle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstratified holdout of the single-class corpus of deceptive reviews."""
    one_class = review_corpus(spark, data_dir).where(F.col("label") == 1)
    return assign_split(one_class, "review_id", None, TEST_SIZE, SEED).select(
        "review_id", "text", F.col("label").cast("int"), "split"
    )


# ---------------------------------------------------------------- text features


def _review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(reviews(spark, data_dir).where(F.col("text").isNotNull()).select("review_id", "text"), table_rows(spark, data_dir, "reviews"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of every review, in order, repeats kept."""
    from textwatch.functions.text import tokenize as tok

    return _review_texts(spark, data_dir).select("review_id", tok("text").alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    """Review tokens without stop words, in order, repeats kept."""
    spec = feat.TermSpec() if stop_words is None else feat.TermSpec(stop_words=tuple(stop_words))
    return feat.filtered_tokens(_review_texts(spark, data_dir), "text", "tokens", spec).select("review_id", "tokens")


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram then bigram terms of every review, formed after stop-word removal."""
    return feat.add_terms(_review_texts(spark, data_dir), "text", "terms").select("review_id", "terms")


def train_terms(spark: SparkSession, data_dir: str, params: TrainParams = TrainParams()) -> DataFrame:
    return feat.add_terms(train_rows(spark, data_dir, params), "text", "terms", params.spec.terms)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20,000 most frequent terms of the training reviews, indexed alphabetically."""
    vocab = feat.build_vocabulary(train_terms(spark, data_dir), 20_000)
    if vocab.isEmpty():
        raise ValueError("empty vocabulary: the training reviews hold no terms")
    return vocab


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed inverse document frequency of each vocabulary term."""
    return feat.vocabulary_idf(train_terms(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each review."""
    vocab = feat.build_vocabulary(train_terms(spark, data_dir), 20_000)
    texts = feat.add_terms(_review_texts(spark, data_dir), "text", "terms")
    return feat.term_counts(texts, vocab, ["review_id"])


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length tf-idf weights of every request text over the review vocabulary."""
    weights = feat.vocabulary_idf(train_terms(spark, data_dir))
    requests = spread(read_table(spark, data_dir, "requests").where(F.col("text").isNotNull()), table_rows(spark, data_dir, "requests"))
    req_terms = feat.add_terms(requests.select("request_id", "received_at", "text"), "text", "terms")
    return feat.tfidf_long(req_terms, weights, ["request_id", "received_at"])


# ---------------------------------------------------------------- model registry

_MODELS: dict[tuple, tuple[str, TextModel]] = {}


def review_model(spark: SparkSession, data_dir: str, params: TrainParams = TrainParams(), model_dir: str | None = None) -> tuple[str, TextModel]:
    """Train and save the review model, once for each state of the table and parameters.

    Returns its folder and the model.
    """
    key = (spark.sparkContext.applicationId, table_stamp(spark, data_dir, "reviews"), params)
    if key in _MODELS and model_dir is None:
        return _MODELS[key]
    train = train_rows(spark, data_dir, params)
    model = fit_text_classifier(train, params.spec, params.max_iter)
    path = model_dir or fresh_dir(spark, "models")
    model.save(path)
    _MODELS[key] = (path, model)
    return path, model


def train_review_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, params: TrainParams = TrainParams()) -> DataFrame:
    """Train and save the fake-review classifier; one row per vocabulary term with its weight."""
    _, model = review_model(spark, data_dir, params, model_dir)
    return model_terms(spark, model)


def holdout_predictions(spark: SparkSession, data_dir: str, model: TextModel, params: TrainParams = TrainParams()) -> DataFrame:
    """Test rows with ``actual``, ``p`` (probability of class 1) and ``predicted``."""
    test = review_split(spark, data_dir, params).where(F.col("split") == "test")
    scored = model.class_probability(test, 1)
    return scored.select(
        "review_id",
        F.col("label").cast("int").alias("actual"),
        "p",
        F.when(F.col("p") > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
    )


def evaluate_review_model_both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reload the saved model, predict the re-derived holdout; (report, confusion cells)."""
    path, _ = review_model(spark, data_dir)
    model = TextModel.load(path, spark)
    preds = holdout_predictions(spark, data_dir, model)
    cells = confusion_cells(preds, classes=[0, 1])
    return classification_report(cells), cells


def evaluate_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the saved model on the holdout."""
    return evaluate_review_model_both(spark, data_dir)[0]


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout probabilities of the fitted model and of its reloaded copy, side by side."""
    path, fitted = review_model(spark, data_dir)
    fresh = spark.newSession()
    loaded = TextModel.load(path, fresh)
    test = review_split(spark, data_dir).where(F.col("split") == "test").select("review_id", "text")
    a = fitted.class_probability(test, 1).select("review_id", "text", F.col("p").alias("p_fitted"))
    b = loaded.class_probability(a, 1, "text").select("review_id", "p_fitted", F.col("p").alias("p_loaded"))
    return b


def _requests_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "requests").where(~is_blank("text")), table_rows(spark, data_dir, "requests"))


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded class probabilities and a verdict for every non-blank request."""
    path, _ = review_model(spark, data_dir)
    model = TextModel.load(path, spark)
    scored = score_verdicts(model, _requests_to_score(spark, data_dir).select("request_id", "received_at", "text"))
    return scored.select("request_id", "received_at", "p_truthful", "p_deceptive", "verdict")


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All request columns plus ``_p1`` (unrounded probability of deceptive) and verdict."""
    _, model = review_model(spark, data_dir)
    return score_verdicts(model, _requests_to_score(spark, data_dir))


def verdict_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: scored requests, those called deceptive, and their share."""
    s = scored_requests(spark, data_dir).withColumn("day", utc_day("received_at"))
    return (
        s.groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.count(F.when(F.col("_p1") > 0.5, F.lit(1))).alias("n_deceptive"))
        .withColumn("share", F.col("n_deceptive") / F.col("n_scored"))
        .orderBy("day")
    )


def deceptive_share_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical hotel: scored requests, those called deceptive, and their share."""
    from textwatch.functions.text import hotel_key

    s = scored_requests(spark, data_dir).withColumn("hotel", hotel_key("hotel"))
    return (
        s.groupBy("hotel")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.count(F.when(F.col("_p1") > 0.5, F.lit(1))).alias("n_deceptive"))
        .withColumn("share", F.col("n_deceptive") / F.col("n_scored"))
        .orderBy("hotel")
    )


# ---------------------------------------------------------------- other model runs


def fit_multiclass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-class model (polarity x deception) trained on the stratified split; holdout predictions."""
    rows = reviews(spark, data_dir).where(
        F.col("text").isNotNull() & F.col("deceptive").isNotNull() & F.col("polarity").isNotNull()
    )
    rows = rows.select(
        "review_id", "text", F.concat(F.lower("polarity"), F.lit("_"), F.lower("deceptive")).alias("label")
    )
    split = assign_split(rows, "review_id", "label", TEST_SIZE, SEED)
    model = fit_text_classifier(split.where(F.col("split") == "train"), TrainParams().spec, 1000)
    test = split.where(F.col("split") == "test")
    return model.predict(test, "text", "predicted").select(
        "review_id", F.col("label").alias("actual"), "predicted", "p_predicted"
    )


def param_sweep(spark: SparkSession, data_dir: str, grid=((1, 5000), (1, 20000), (2, 5000), (2, 20000))) -> DataFrame:
    """Train and evaluate over n-gram ranges and vocabulary caps; one row per run."""
    out = []
    for ngram_max, max_features in grid:
        params = TrainParams(ngram_max=ngram_max, max_features=max_features)
        _, model = review_model(spark, data_dir, params)
        preds = holdout_predictions(spark, data_dir, model, params)
        report = {r["class"]: r for r in classification_report(confusion_cells(preds, classes=[0, 1])).collect()}
        out.append(
            (ngram_max, max_features, model.params["n_terms"], report["accuracy"]["support"], report["accuracy"]["f1"], report["macro avg"]["f1"])
        )
    schema = "ngram_max int, max_features int, n_terms bigint, n_test bigint, accuracy double, macro_f1 double"
    runs = spark.createDataFrame(out, schema)
    # Keep a record of every run (parameters and metrics), like a tracking store would.
    runs.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(f"{work_dir(spark)}/textwatch/runs")
    return runs


def language_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on shared documents with 'English or not' as a stand-in label; holdout report."""
    docs = spread(read_table(spark, data_dir, "documents"))
    stand_in = docs.select(
        "doc_id", "text", F.when(F.col("lang") == "en", F.lit("deceptive")).otherwise(F.lit("truthful")).alias("deceptive")
    )
    corpus, mapping = labeled_corpus(stand_in, "doc_id")
    split = assign_split(corpus, "doc_id", "label", TEST_SIZE, SEED)
    model = fit_text_classifier(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    scored = model.class_probability(test, 1).select(
        F.col("label").cast("int").alias("actual"), F.when(F.col("p") > 0.5, 1).otherwise(0).alias("predicted")
    )
    return classification_report(confusion_cells(scored, classes=[0, 1]))


# ---------------------------------------------------------------- vocabulary drift


def vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 20,000-term vocabulary of the training reviews from bounded summaries."""
    return feat.approx_vocabulary(train_terms(spark, data_dir), 20_000)


def _request_terms(spark: SparkSession, data_dir: str, spec: feat.TermSpec = feat.TermSpec()) -> DataFrame:
    requests = spread(read_table(spark, data_dir, "requests").where(~is_blank("text")), table_rows(spark, data_dir, "requests"))
    return feat.add_terms(requests.select("request_id", "received_at", "text"), "text", "terms", spec)


def oov_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, the share of request term occurrences outside the trained vocabulary."""
    vocab = feat.build_vocabulary(train_terms(spark, data_dir), 20_000).select("term", F.lit(True).alias("_known"))
    terms = _request_terms(spark, data_dir).withColumn("day", utc_day("received_at"))
    rows = terms.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    occ = (
        feat.explode_terms(terms, "terms", "day")
        .join(F.broadcast(vocab), "term", "left")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_terms"), F.count(F.when(F.col("_known").isNull(), 1)).alias("n_oov"))
    )
    return (
        rows.join(occ, "day", "left")
        .select(
            "day",
            "n_rows",
            F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
            F.coalesce("n_oov", F.lit(0)).cast("long").alias("n_oov"),
        )
        .withColumn("oov_share", F.try_divide(F.col("n_oov").cast("double"), F.col("n_terms").cast("double")))
        .orderBy("day")
    )


def vocabulary_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival week, the overlap of the week's own 20,000-term vocabulary with the trained one."""
    trained = feat.build_vocabulary(train_terms(spark, data_dir), 20_000).select("term", F.lit(True).alias("_known"))
    week = utc_week("received_at").alias("week_start")
    weeks = read_table(spark, data_dir, "requests").select(week).distinct()
    terms = _request_terms(spark, data_dir).select(week, "terms")
    # The trained vocabulary has at most 20,000 terms.
    shared = feat.top_terms_by(terms, "week_start").join(F.broadcast(trained), "term", "left").groupBy("week_start")
    shared = shared.agg(F.count(F.lit(1)).alias("n_terms"), F.count("_known").alias("n_shared"))
    either = F.col("n_terms") + trained.agg(F.count(F.lit(1)).alias("n")).scalar() - F.col("n_shared")
    return (
        weeks.join(shared, "week_start", "left")
        .select("week_start", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_terms", "n_shared")))
        .withColumn("jaccard", F.coalesce(F.try_divide("n_shared", either), F.lit(0.0)))
        .orderBy("week_start")
    )


def term_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival week, categorical PSI of request word shares against the training reviews."""
    from textwatch.operators import drift

    expected = feat.explode_terms(feat.filtered_tokens(train_rows(spark, data_dir), "text", "terms"), "terms").select(
        F.col("term").alias("value")
    )
    requests = spread(read_table(spark, data_dir, "requests").where(~is_blank("text")), table_rows(spark, data_dir, "requests"))
    weekly = feat.filtered_tokens(requests, "text", "terms").select(
        utc_week("received_at").alias("week_start"), F.explode_outer("terms").alias("value")
    )
    psi = drift.psi_categorical(expected, weekly, groups=["week_start"])
    return psi.select("week_start", F.col("n_actual").alias("n_words"), "psi").orderBy("week_start")


PROBABILITY_EDGES = tuple(i / 10 for i in range(11))


def score_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival week, PSI and KS of the model's deceptive probability on requests
    against its distribution on the review holdout (ten fixed probability bins)."""
    from textwatch.operators import drift

    from textwatch.session import work_dir

    _, model = review_model(spark, data_dir)
    work_dir(spark)
    # Scores feed several aggregations; materialise them once instead of re-scoring per branch.
    holdout = holdout_predictions(spark, data_dir, model).select(F.col("p").alias("value")).checkpoint(eager=True)
    weekly = (
        scored_requests(spark, data_dir)
        .select(utc_week("received_at").alias("week_start"), F.col("_p1").alias("value"))
        .checkpoint(eager=True)
    )
    psi = drift.psi_numeric(holdout, weekly, list(PROBABILITY_EDGES), groups=["week_start"])
    ks = drift.ks_two_sample(holdout, weekly, groups=["week_start"])
    return psi.join(ks, "week_start").select(
        "week_start", "psi", "n_expected", "n_actual", F.col("d").alias("ks_d"), F.col("p").alias("ks_p"), F.col("method").alias("ks_method")
    ).orderBy("week_start")


def tfidf_reference_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit tf-idf weights of every review with scikit-learn's 318-word English stop list
    instead of Spark's 181-word list (vocabulary and idf fitted on the training rows)."""
    from textwatch.functions.stopwords import SKLEARN_ENGLISH_STOP_WORDS

    spec = feat.TermSpec(stop_words=tuple(SKLEARN_ENGLISH_STOP_WORDS))
    terms = feat.add_terms(train_rows(spark, data_dir), "text", "terms", spec)
    vocab = feat.build_vocabulary(terms, 20_000)
    weights = feat.idf_table(terms, vocab)
    texts = feat.add_terms(_review_texts(spark, data_dir), "text", "terms", spec)
    return feat.tfidf_long(texts, weights, ["review_id"])


def filter_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose text is worth scoring: non-null and non-blank after stripping."""
    from textwatch.operators.prepare import filter_blank as keep_non_blank

    return keep_non_blank(read_table(spark, data_dir, "requests"), "text").select("request_id", "text")


# ---------------------------------------------------------------- reference SQL
#
# Plain-SQL restatements (DuckDB dialect) over views named like the tables, to test the
# Spark jobs against an independent engine.

_STOP_SQL = sql_list(SPARK_ENGLISH_STOP_WORDS)
_TOKENS_SQL = f"regexp_extract_all(lower(text), {sql_string(TOKEN_PATTERN)})"
_FILTERED_SQL = f"list_filter({_TOKENS_SQL}, lambda t: NOT list_contains({_STOP_SQL}, t))"


def _terms_sql(tokens: str) -> str:
    return (
        f"list_concat({tokens}, CASE WHEN len({tokens}) >= 2 THEN "
        f"list_transform(range(1, len({tokens})), lambda i: {tokens}[i] || ' ' || {tokens}[i + 1]) ELSE [] END)"
    )


TOKENIZE_SQL = f"SELECT review_id, {_TOKENS_SQL} AS tokens FROM reviews WHERE text IS NOT NULL"

REMOVE_STOP_WORDS_SQL = f"SELECT review_id, {_FILTERED_SQL} AS tokens FROM reviews WHERE text IS NOT NULL"

NGRAMS_SQL = f"""SELECT review_id, {_terms_sql('f')} AS terms
FROM (SELECT review_id, {_FILTERED_SQL} AS f FROM reviews WHERE text IS NOT NULL)"""

CORPUS_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE text IS NOT NULL AND deceptive IS NOT NULL) AS BIGINT) AS n_corpus,
       CAST(count(DISTINCT lower(deceptive)) FILTER (WHERE text IS NOT NULL) AS BIGINT) AS n_labels,
       count(DISTINCT lower(deceptive)) FILTER (WHERE text IS NOT NULL) > 1 AS stratified
FROM reviews"""

SELECT_LABELED_SQL = "SELECT review_id, text, deceptive AS label FROM reviews WHERE text IS NOT NULL AND deceptive IS NOT NULL"

DROP_INCOMPLETE_SQL = """SELECT * FROM reviews
WHERE review_id IS NOT NULL AND deceptive IS NOT NULL AND hotel IS NOT NULL AND polarity IS NOT NULL
  AND source IS NOT NULL AND text IS NOT NULL AND rating IS NOT NULL AND nightly_rate IS NOT NULL
  AND NOT isnan(nightly_rate) AND posted_at IS NOT NULL"""

FILTER_BLANK_SQL = f"SELECT request_id, text FROM requests WHERE text IS NOT NULL AND trim(text, {WHITESPACE_SQL}) <> ''"

_CORPUS_SQL = """SELECT review_id, text,
       CASE lower(deceptive) WHEN 'deceptive' THEN 1 WHEN 'truthful' THEN 0 END AS label
FROM reviews WHERE text IS NOT NULL AND deceptive IS NOT NULL"""

_SIZES_SQL = f"""
WITH c AS ({_CORPUS_SQL}),
k AS (SELECT label, count(*) AS n FROM c GROUP BY label),
t AS (SELECT sum(n) AS total, CAST(ceil(CAST(0.2 AS DOUBLE) * sum(n)) AS BIGINT) AS n_test FROM k),
b AS (SELECT k.label, k.n, (k.n * (t.total - t.n_test)) // t.total AS base,
             (k.n * (t.total - t.n_test)) % t.total AS rem, t.total - t.n_test AS train_total FROM k, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk, train_total - sum(base) OVER () AS leftover FROM b)
SELECT CAST(label AS INTEGER) AS label, CAST(n AS BIGINT) AS n,
       CAST(base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT) AS n_train,
       CAST(n - base - CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT) AS n_test
FROM r"""

SPLIT_SIZES_SQL = _SIZES_SQL + " ORDER BY label"

STRATIFIED_SPLIT_SQL = f"""
WITH c AS ({_CORPUS_SQL}), s AS ({_SIZES_SQL}),
o AS (SELECT c.*, row_number() OVER (PARTITION BY c.label ORDER BY md5('42:' || CAST(c.review_id AS VARCHAR)), c.review_id) AS rn FROM c)
SELECT o.review_id, o.text, CAST(o.label AS INTEGER) AS label, CASE WHEN o.rn <= s.n_train THEN 'train' ELSE 'test' END AS split
FROM o JOIN s ON s.label = o.label"""

SHUFFLE_SPLIT_SQL = f"""
WITH c AS (SELECT * FROM ({_CORPUS_SQL}) WHERE label = 1),
t AS (SELECT count(*) - CAST(ceil(CAST(0.2 AS DOUBLE) * count(*)) AS BIGINT) AS n_train FROM c),
o AS (SELECT c.*, row_number() OVER (ORDER BY md5('42:' || CAST(c.review_id AS VARCHAR)), c.review_id) AS rn FROM c)
SELECT review_id, text, CAST(label AS INTEGER) AS label, CASE WHEN rn <= (SELECT n_train FROM t) THEN 'train' ELSE 'test' END AS split
FROM o"""

_TRAIN_TERMS_SQL = f"""SELECT review_id, {_terms_sql('f')} AS terms
FROM (SELECT review_id, {_FILTERED_SQL} AS f FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train')"""

_VOCAB_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, occurrences FROM (
  SELECT term, CAST(count(*) AS BIGINT) AS occurrences
  FROM (SELECT unnest(terms) AS term FROM ({_TRAIN_TERMS_SQL}))
  GROUP BY term ORDER BY occurrences DESC, term LIMIT 20000)"""

BUILD_VOCABULARY_SQL = _VOCAB_SQL

_IDF_SQL = f"""
WITH tt AS ({_TRAIN_TERMS_SQL}), v AS ({_VOCAB_SQL}),
d AS (SELECT term, count(*) AS df FROM (SELECT unnest(list_distinct(terms)) AS term FROM tt) GROUP BY term)
SELECT v.term, CAST(coalesce(d.df, 0) AS BIGINT) AS df,
       ln((1.0 + (SELECT count(*) FROM tt)) / (1.0 + coalesce(d.df, 0))) + 1.0 AS idf
FROM v LEFT JOIN d USING (term)"""

IDF_SQL = _IDF_SQL

TERM_COUNTS_SQL = f"""
WITH v AS ({_VOCAB_SQL}),
r AS (SELECT row_number() OVER () AS rid, review_id, {_terms_sql('f')} AS terms
      FROM (SELECT review_id, {_FILTERED_SQL} AS f FROM reviews WHERE text IS NOT NULL)),
o AS (SELECT rid, review_id, unnest(terms) AS term FROM r)
SELECT review_id, term, CAST(count(*) AS BIGINT) AS n FROM o JOIN v USING (term) GROUP BY rid, review_id, term"""

TFIDF_SQL = f"""
WITH w AS ({_IDF_SQL}),
r AS (SELECT row_number() OVER () AS rid, request_id, received_at, {_terms_sql('f')} AS terms
      FROM (SELECT request_id, received_at, {_FILTERED_SQL} AS f FROM requests WHERE text IS NOT NULL)),
c AS (SELECT rid, request_id, received_at, term, count(*) * any_value(w.idf) AS raw
      FROM (SELECT rid, request_id, received_at, unnest(terms) AS term FROM r) JOIN w USING (term)
      GROUP BY rid, request_id, received_at, term)
SELECT request_id, received_at, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY rid)) AS weight FROM c"""

OOV_SHARE_BY_DAY_SQL = f"""
WITH v AS ({_VOCAB_SQL}),
r AS (SELECT CAST(received_at AS DATE) AS day, {_terms_sql('f')} AS terms
      FROM (SELECT received_at, {_FILTERED_SQL} AS f FROM requests
            WHERE text IS NOT NULL AND trim(text, {WHITESPACE_SQL}) <> '')),
n AS (SELECT day, count(*) AS n_rows FROM r GROUP BY day),
o AS (SELECT day, count(*) AS n_terms, count(*) FILTER (WHERE v.term IS NULL) AS n_oov
      FROM (SELECT day, unnest(terms) AS term FROM r) x LEFT JOIN v USING (term) GROUP BY day)
SELECT n.day, CAST(n.n_rows AS BIGINT) AS n_rows, CAST(coalesce(o.n_terms, 0) AS BIGINT) AS n_terms,
       CAST(coalesce(o.n_oov, 0) AS BIGINT) AS n_oov,
       CASE WHEN coalesce(o.n_terms, 0) = 0 THEN NULL ELSE o.n_oov / o.n_terms END AS oov_share
FROM n LEFT JOIN o USING (day) ORDER BY day"""

TERM_SHARE_DRIFT_SQL = f"""
WITH e AS (SELECT w AS value, count(*) AS n
           FROM (SELECT unnest({_FILTERED_SQL}) AS w FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train')
           GROUP BY w),
te AS (SELECT sum(n) AS t FROM e),
r AS (SELECT CAST(date_trunc('week', received_at) AS DATE) AS week_start, {_FILTERED_SQL} AS f
      FROM requests WHERE text IS NOT NULL AND trim(text, {WHITESPACE_SQL}) <> ''),
weeks AS (SELECT DISTINCT week_start FROM r),
a AS (SELECT week_start, w AS value, count(*) AS n FROM (SELECT week_start, unnest(f) AS w FROM r) GROUP BY week_start, w),
ta AS (SELECT week_start, sum(n) AS t FROM a GROUP BY week_start),
u AS (SELECT wk.week_start, e.value, e.n AS ne, a.n AS na FROM weeks wk CROSS JOIN e
      LEFT JOIN a ON a.week_start = wk.week_start AND a.value = e.value
      UNION ALL
      SELECT a.week_start, a.value, NULL, a.n FROM a LEFT JOIN e ON e.value = a.value WHERE e.value IS NULL),
s AS (SELECT u.week_start,
             CASE WHEN coalesce(ne, 0) = 0 THEN 1e-8 ELSE ne / (SELECT t FROM te) END AS se,
             CASE WHEN coalesce(na, 0) = 0 THEN 1e-8 ELSE na / ta.t END AS sa
      FROM u LEFT JOIN ta USING (week_start))
SELECT wk.week_start, CAST(coalesce(ta.t, 0) AS BIGINT) AS n_words,
       CASE WHEN coalesce(ta.t, 0) > 0 THEN (SELECT sum((se - sa) * ln(se / sa)) FROM s WHERE s.week_start = wk.week_start) END AS psi
FROM weeks wk LEFT JOIN ta USING (week_start) ORDER BY week_start"""


def deceptive_share_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel chain, the share of scored requests the model calls deceptive.

    Requests are joined to the ``hotels`` dimension on the canonical hotel key; independent
    hotels (no chain) form the group 'independent', and requests naming no known hotel the
    group 'unknown'. Fake-review campaigns often target a brand rather than one hotel.
    """
    from textwatch.functions.text import hotel_key

    hotels = read_table(spark, data_dir, "hotels").select(
        "hotel", F.coalesce("chain", F.lit("independent")).alias("chain")
    )
    s = scored_requests(spark, data_dir).withColumn("hotel", hotel_key("hotel"))
    joined = s.join(hotels, "hotel", "left").withColumn("chain", F.coalesce("chain", F.lit("unknown")))
    return (
        joined.groupBy("chain")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count(F.when(F.col("_p1") > 0.5, 1)).alias("n_deceptive"),
            F.count_distinct("hotel").alias("n_hotels"),
        )
        .withColumn("share", F.col("n_deceptive") / F.col("n_scored"))
        .select("chain", "n_hotels", "n_scored", "n_deceptive", "share")
        .orderBy("chain")
    )
