"""Training and evaluating straight from a raw CSV file of labelled reviews.

The file's text and label columns are detected, rows missing either are dropped, labels
are encoded, and the exact holdout is keyed by a content hash of (text, label), since a
raw file has no row key; identical rows share a key and tie. The model is saved under
the given folder, and evaluation re-derives the same holdout from the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwatch.operators.metrics import classification_report, confusion_cells
from textwatch.operators.model import TextModel, fit_text_classifier
from textwatch.operators.prepare import detect_text_label_columns, normalize_labels, select_labeled
from textwatch.operators.split import assign_split
from textwatch.plans.reviews import TrainParams
from textwatch.sources.csv_files import read_csv
from textwatch.sources.tables import spread


def csv_split(spark: SparkSession, data_path: str, params: TrainParams = TrainParams()) -> DataFrame:
    """``row_key, text, label, split`` of a raw labelled CSV file."""
    raw = read_csv(spark, data_path)
    text_col, label_col = detect_text_label_columns(raw)
    corpus = select_labeled(raw, text_col, label_col)
    corpus = corpus.withColumn("row_key", F.sha2(F.concat_ws("\u0001", F.col("text").cast("string"), F.col("label").cast("string")), 256))
    corpus, _ = normalize_labels(corpus, "label")
    n_labels = corpus.select(F.count_distinct("label")).first()[0]
    return spread(assign_split(corpus, "row_key", "label" if n_labels > 1 else None, params.test_size, params.seed))


def train_pipeline(spark: SparkSession, data_path: str, model_out: str, params: TrainParams = TrainParams()) -> TextModel:
    """Fit TF-IDF and logistic regression on the training rows of a CSV file; save it."""
    split = csv_split(spark, data_path, params)
    train = split.where(F.col("split") == "train").select(F.col("text").cast("string").alias("text"), "label")
    model = fit_text_classifier(train, params.spec, params.max_iter)
    model.save(model_out)
    return model


def evaluate_pipeline(spark: SparkSession, data_path: str, model_path: str, params: TrainParams = TrainParams()) -> tuple[DataFrame, DataFrame]:
    """Reload a saved model and report on the re-derived holdout: (class report, cells)."""
    model = TextModel.load(model_path, spark)
    test = csv_split(spark, data_path, params).where(F.col("split") == "test")
    scored = model.predict(test.withColumn("text", F.col("text").cast("string")), "text", "predicted").select(
        F.col("label").alias("actual"), "predicted"
    )
    cells = confusion_cells(scored)
    return classification_report(cells), cells
