"""The staged flow: stored splits, a model trained from them, and its evaluation.

Stage one cleans the review table the strict way (rows complete in every column, text
stripped, labels exactly as stored) and writes train and test into one folder
partitioned by ``split``. Stage two reads only the train partition, encodes labels and
fits the model. Stage three reads only the test partition and scores it. Parquet joins
the stages, and partition pruning keeps each stage to its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwatch.operators.metrics import classification_report, confusion_cells
from textwatch.operators.model import TextModel, fit_text_classifier, model_terms
from textwatch.operators.prepare import drop_incomplete, encode_labels, label_mapping, strip_text
from textwatch.operators.split import assign_split
from textwatch.plans.reviews import SEED, TEST_SIZE, TrainParams
from textwatch.session import fresh_dir
from textwatch.sources import versioned
from textwatch.sources.tables import read_table, table_stamp

# Per Spark application: stored split folders and stage-two models.
_SPLITS: dict[tuple, str] = {}
_STAGED_MODELS: dict[tuple, tuple[str, TextModel, dict | None]] = {}


def write_splits(df: DataFrame, out_dir: str) -> None:
    """Store a split table, partitioned by ``split``, as the newest version under ``out_dir``."""
    versioned.write_next(df, out_dir, "split")


def read_split(spark: SparkSession, split_dir: str, name: str) -> DataFrame:
    """One stored split (partition pruning reads only its folder)."""
    return versioned.latest(spark, split_dir).where(F.col("split") == name).select("review_id", "text", "label")


def prepare_stored_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Stage one: strict cleaning, stratified split by raw label, stored partitioned by split."""
    clean = strip_text(drop_incomplete(read_table(spark, data_dir, "reviews"))).select(
        "review_id", "text", F.col("deceptive").alias("label")
    )
    split = assign_split(clean, "review_id", "label", test_size, seed)
    out = out_dir or fresh_dir(spark, "splits")
    write_splits(split, out)
    _SPLITS[(spark.sparkContext.applicationId, table_stamp(spark, data_dir, "reviews"))] = out
    return versioned.latest(spark, out).select("review_id", "text", "label", "split")


def _split_dir(spark: SparkSession, data_dir: str) -> str:
    key = (spark.sparkContext.applicationId, table_stamp(spark, data_dir, "reviews"))
    if key not in _SPLITS:
        prepare_stored_splits(spark, data_dir)
    return _SPLITS[key]


def staged_model(spark: SparkSession, data_dir: str, params: TrainParams = TrainParams()) -> tuple[str, TextModel, dict | None]:
    """Stage two: fit on the stored train split and save the model, once for each split and parameters."""
    split_dir = _split_dir(spark, data_dir)
    key = (spark.sparkContext.applicationId, split_dir, versioned.versions(spark, split_dir)[-1], repr(params))
    if key in _STAGED_MODELS:
        return _STAGED_MODELS[key]
    train = read_split(spark, split_dir, "train")
    mapping = label_mapping(train, "label")
    train = encode_labels(train, "label", mapping)
    model = fit_text_classifier(train, params.spec, params.max_iter)
    model.params["label_mapping"] = mapping
    path = fresh_dir(spark, "models")
    model.save(path)
    _STAGED_MODELS[key] = (path, model, mapping)
    return _STAGED_MODELS[key]


def train_from_stored_split(spark: SparkSession, data_dir: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Stage two: one row per vocabulary term with idf and the weight toward the second class."""
    _, model, _ = staged_model(spark, data_dir, params)
    return model_terms(spark, model)


def evaluate_stored_split_both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage three: (confusion cells, class report) of the stored test split."""
    path, _, mapping = staged_model(spark, data_dir)
    model = TextModel.load(path, spark)
    test = encode_labels(read_split(spark, _split_dir(spark, data_dir), "test"), "label", mapping)
    scored = model.predict(test, "text", "predicted").select(
        F.col("label").cast("string").alias("actual"), F.col("predicted").cast("string").alias("predicted")
    )
    cells = confusion_cells(scored)
    return cells, classification_report(cells)


def evaluate_stored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three: confusion cells of the stage-two model on the stored test split."""
    return evaluate_stored_split_both(spark, data_dir)[0].orderBy("actual", "predicted")
