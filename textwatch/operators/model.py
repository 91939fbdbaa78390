"""The TF-IDF logistic-regression text classifier.

The fitted model is a ``PipelineModel`` of built-in stages only (an SQL term stage,
``CountVectorizerModel``, ``ElementwiseProduct`` with the idf, ``Normalizer`` and
``LogisticRegressionModel``), so it saves, loads and scores streams without custom code.
Beside it a small metadata table records the class order, parameters and row count.

The objective is ``C * sum(log-loss) + 0.5 * |w|^2`` with an unpenalised intercept. Spark
averages the loss, so it is fitted with ``regParam = 1 / (C * n)`` and
``standardization=False``; with two classes it is binomial, with more multinomial. The
default tolerance of 1e-10 keeps weights within about 1e-4 of the optimum; 1e-6 left
errors near 1e-2 on review data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textwatch.operators.features import FeatureSpec, add_terms, build_vocabulary, terms_stage, vector_idf, vector_stages, weight_stages

ROWS_PER_PARTITION = 50_000

VERDICT_DECEPTIVE = "Deceptive / Fake"
VERDICT_TRUTHFUL = "Truthful / Real"


@dataclass
class TextModel:
    """A fitted classifier: the Spark pipeline plus its class order and parameters."""

    pipeline: PipelineModel
    classes: list
    params: dict

    @property
    def lr(self):
        return self.pipeline.stages[-1]

    @property
    def vocabulary(self) -> list[str]:
        return list(self.pipeline.stages[1].vocabulary)

    @property
    def idf(self) -> list[float]:
        return list(self.pipeline.stages[2].getScalingVec().toArray())

    def save(self, path: str) -> None:
        """Write pipeline and metadata under ``path``, which must not hold a model yet."""
        self.pipeline.write().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        meta = json.dumps({"classes": self.classes, "params": self.params})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{path}/meta")

    @staticmethod
    def load(path: str, spark: SparkSession | None = None) -> "TextModel":
        spark = spark or SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return TextModel(PipelineModel.load(f"{path}/pipeline"), meta["classes"], meta["params"])

    def transform(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Append ``_prob`` (array of class probabilities) and ``_pred`` (class index)."""
        renamed = df if text_col == "_text" else df.withColumn("_text", F.col(text_col))
        out = self.pipeline.transform(renamed)
        out = out.withColumn("_prob", vector_to_array("_probability"))
        return out.drop("_text", "_terms", "_tok", "_tf", "_tfidf", "_features", "_raw", "_probability", "_prediction")

    def class_probability(self, df: DataFrame, cls, text_col: str = "text") -> DataFrame:
        """Append ``p`` = probability of class ``cls``."""
        i = self.classes.index(cls)
        return self.transform(df, text_col).withColumn("p", F.col("_prob")[i]).drop("_prob")

    def predict(self, df: DataFrame, text_col: str = "text", out: str = "prediction") -> DataFrame:
        """Append the most probable class (the first class on a tie)."""
        scored = self.transform(df, text_col)
        best = F.array_position(F.col("_prob"), F.array_max("_prob")) - 1
        classes = F.array(*[F.lit(c) for c in self.classes])
        return scored.withColumn(out, classes[best]).withColumn("p_predicted", F.array_max("_prob")).drop("_prob")


def fit_text_classifier(
    train: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    max_iter: int = 1000,
    c: float = 1.0,
    tol: float = 1e-10,
    text_col: str = "text",
    label_col: str = "label",
) -> TextModel:
    """Fit vocabulary, idf and logistic regression on the training rows.

    Raises ValueError when the rows hold fewer than two classes or no vocabulary term.
    """
    # The terms feed the vocabulary and the vectors: materialise them once rather than
    # re-deriving the split for each use.
    rows = train.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    terms = add_terms(rows, "text", "terms", spec.terms).select("terms", "label").persist(StorageLevel.MEMORY_AND_DISK)
    vectors = None
    try:
        counts = {r["label"]: r["count"] for r in terms.groupBy("label").count().collect()}
        if None in counts:
            raise ValueError("training labels must not be null")
        classes = sorted(counts)
        if len(classes) < 2:
            raise ValueError(f"need at least two classes to train, got {classes}")
        n = sum(counts.values())
        vocabulary = [r["term"] for r in build_vocabulary(terms, spec.max_features).orderBy("term_index").collect()]
        if not vocabulary:
            raise ValueError("empty vocabulary: the training text has no terms")
        vectors = count_vectors(terms, vocabulary).persist(StorageLevel.DISK_ONLY)
        idf = vector_idf(vectors, n)
        # The vectors are stored now; the optimiser needs the memory that the terms take.
        terms.unpersist()
        lr_model = fit_on_vectors(vectors, idf, counts, max_iter, c, tol)
    finally:
        terms.unpersist()
        if vectors is not None:
            vectors.unpersist()
    params = {
        "ngram_min": spec.terms.ngram_min,
        "ngram_max": spec.terms.ngram_max,
        "max_features": spec.max_features,
        "max_iter": max_iter,
        "C": c,
        "n_train": n,
        "n_terms": len(vocabulary),
        "iterations": lr_model.summary.totalIterations if lr_model.hasSummary else None,
    }
    stages = [terms_stage(spec.terms, "_text"), *vector_stages(vocabulary, idf), lr_model]
    return TextModel(PipelineModel(stages=stages), classes, params)


def fit_partitions(n: int, cores: int) -> int:
    """Partitions for fitting ``n`` rows.

    Every optimiser step is a Spark job: small training sets fit fastest in one partition, and
    larger ones when every core has equally many, of at most ROWS_PER_PARTITION rows.
    """
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return parts if parts == 1 else -(-parts // cores) * cores


def count_vectors(terms: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace the column ``terms`` by ``_tf``, the terms' counts over the vocabulary."""
    return vector_stages(vocabulary, [1.0] * len(vocabulary), terms_col="terms")[0].transform(terms).drop("terms")


def fit_on_vectors(vectors: DataFrame, idf: list[float], counts: dict, max_iter: int = 1000, c: float = 1.0, tol: float = 1e-10) -> LogisticRegressionModel:
    """Fit logistic regression on rows of ``_tf, label``, weighed by ``idf`` and scaled to unit length.

    ``counts`` has the number of rows of each class. Terms with an idf of 0 take no part.
    """
    n, classes = sum(counts.values()), sorted(counts)
    index = F.lit(None).cast("double")
    for i, cls in enumerate(classes):
        index = F.when(F.col("label") == F.lit(cls), F.lit(float(i))).otherwise(index)
    features = PipelineModel(stages=weight_stages(idf)).transform(vectors).select("_features", index.alias("_y"))
    # The optimiser reads its input twice and keeps blocks of it in memory, so the input itself
    # waits on disk. The shuffle comes last: steps after it are sent with every optimiser step.
    parts = fit_partitions(n, vectors.sparkSession.sparkContext.defaultParallelism)
    features = features.repartition(parts).persist(StorageLevel.DISK_ONLY)
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_y",
        predictionCol="_prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial" if len(classes) == 2 else "multinomial",
        # Stacking instances into 4 MB blocks halves the time per optimiser step
        # against the automatic size on sparse tf-idf rows; the solution is unchanged.
        maxBlockSizeInMB=4.0,
    )
    try:
        return lr.fit(features)
    finally:
        features.unpersist()


def model_terms(spark: SparkSession, model: TextModel) -> DataFrame:
    """``term, term_index, idf, weight, intercept`` of a binary model (weight toward class 2)."""
    weights = model.lr.coefficients.toArray().tolist()
    intercept = float(model.lr.intercept)
    rows = [(t, i, float(f), float(w), intercept) for i, (t, f, w) in enumerate(zip(model.vocabulary, model.idf, weights))]
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("term_index", T.IntegerType()),
            T.StructField("idf", T.DoubleType()),
            T.StructField("weight", T.DoubleType()),
            T.StructField("intercept", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def score_verdicts(model: TextModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rounded class probabilities and a verdict per row (classes must be 0 and 1)."""
    if model.classes != [0, 1]:
        raise ValueError(f"verdicts need classes [0, 1], model has {model.classes}")
    scored = model.transform(df, text_col)
    p1 = F.col("_prob")[1]
    return (
        scored.withColumn("p_truthful", F.bround(F.col("_prob")[0], 3))
        .withColumn("p_deceptive", F.bround(p1, 3))
        .withColumn("verdict", F.when(p1 > 0.5, F.lit(VERDICT_DECEPTIVE)).otherwise(F.lit(VERDICT_TRUTHFUL)))
        .withColumn("_p1", p1)
        .drop("_prob")
    )


def top_reasons(model: TextModel, df: DataFrame, text_col: str = "text", count: int = 5, out: str = "reasons") -> DataFrame:
    """Add the ``count`` terms that speak most for the second class of a binary model, greatest first.

    A term's contribution is its tf-idf weight in the text times its weight in the model; only
    positive ones are listed, and ties go by term. All of it happens on each row's own term
    vector, so no terms are shuffled.
    """
    weigh = ElementwiseProduct(scalingVec=model.lr.coefficients, inputCol="_features", outputCol="_weighed")
    stages = PipelineModel(stages=[*model.pipeline.stages[:-1], weigh])
    rows = stages.transform(df.withColumn("_text", F.col(text_col)))
    vector = F.unwrap_udt("_weighed")
    # The vocabulary is in order of term, so equal contributions sort by their index.
    entries = F.zip_with(vector["values"], vector["indices"], lambda v, i: F.struct((-v).alias("less"), i.alias("at")))
    best = F.slice(F.array_sort(F.filter(entries, lambda e: e["less"] < 0)), 1, count)
    terms = df.sparkSession.createDataFrame(list(enumerate(model.vocabulary)), "at int, term string")
    terms = terms.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "term"))), lambda t: t["term"]).alias("terms")).scalar()
    rows = rows.withColumn("_best", best).withColumn("_vocabulary", terms)
    return rows.select(*df.columns, F.transform("_best", lambda e: F.get("_vocabulary", e["at"])).alias(out))
