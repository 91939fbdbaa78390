"""Cleaning a labelled text table into a (text, label) corpus.

Two cleaning paths exist:

* the lenient path (``select_labeled`` then ``normalize_labels``): keep rows where text
  and label are present, text untouched, labels lower-cased and encoded to 1/0 when the
  whole column fits one known vocabulary;
* the strict path (``drop_incomplete`` then ``strip_text``): drop rows with a null in
  any column, strip the text, keep labels exactly as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textwatch.functions.text import is_blank, strip_ws

# Column names that mark the text and the label column, compared case-insensitively; the
# first matching column in column order wins.
TEXT_COLUMN_NAMES = ("text", "review", "content", "opinion")
LABEL_COLUMN_NAMES = ("label", "class", "target", "deceptive", "truthful")

# Label vocabularies that encode to 1 (deceptive, fake) and 0 (truthful, real).
LABEL_VOCABULARIES = ({"deceptive": 1, "truthful": 0}, {"fake": 1, "real": 0})


def column_by_name(columns: Sequence[str], names: Sequence[str]) -> str | None:
    """First column, in column order, whose lower-cased name is one of ``names``."""
    for c in columns:
        if c.lower() in names:
            return c
    return None


def select_labeled(df: DataFrame, text_col: str, label_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project to ``keep + [text, label]`` and drop rows null in text or label.

    Text is not stripped; nulls in other columns do not matter.
    """
    return (
        df.select(*keep, F.col(text_col).alias("text"), F.col(label_col).alias("label"))
        .where(F.col("text").isNotNull() & F.col("label").isNotNull())
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with a value in every column; NaN counts as missing."""
    return df.na.drop(how="any")


def strip_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Strip surrounding white space from the text; text that becomes empty is kept."""
    return df.withColumn(text_col, strip_ws(F.col(text_col).cast("string")))


def filter_blank(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows whose text is non-null and non-empty after stripping white space."""
    return df.where(~is_blank(text_col))


def label_mapping(df: DataFrame, label_col: str = "label") -> dict[str, int] | None:
    """The 1/0 encoding that fits the whole (lower-cased) label column, or None.

    Runs one aggregate. Only string columns can be encoded; one stray value, or a mix of
    vocabularies, leaves the column as text. A single-valued column is mapped.
    """
    if not isinstance(df.schema[label_col].dataType, T.StringType):
        return None
    low = F.lower(F.col(label_col))
    aggs = [
        F.coalesce(F.bool_and(low.isin(list(vocab))), F.lit(True)).alias(f"fits{i}")
        for i, vocab in enumerate(LABEL_VOCABULARIES)
    ]
    row = df.where(F.col(label_col).isNotNull()).agg(*aggs).first()
    for i, vocab in enumerate(LABEL_VOCABULARIES):
        if row[f"fits{i}"]:
            return vocab
    return None


def encode_labels(df: DataFrame, label_col: str = "label", mapping: dict[str, int] | None = None) -> DataFrame:
    """Lower-case string labels and apply a 1/0 mapping when one is given."""
    if not isinstance(df.schema[label_col].dataType, T.StringType):
        return df
    low = F.lower(F.col(label_col))
    if mapping is None:
        return df.withColumn(label_col, low)
    expr: Column | None = None
    for key, value in mapping.items():
        expr = (F.when(low == key, F.lit(value)) if expr is None else expr.when(low == key, F.lit(value)))
    return df.withColumn(label_col, expr.cast("int"))


def normalize_labels(df: DataFrame, label_col: str = "label") -> tuple[DataFrame, dict[str, int] | None]:
    """Lower-case labels and encode them to 1/0 when the whole column fits one vocabulary."""
    mapping = label_mapping(df, label_col)
    return encode_labels(df, label_col, mapping), mapping


def labeled_corpus(
    df: DataFrame,
    key_col: str,
    text_col: str | None = None,
    label_col: str | None = None,
) -> tuple[DataFrame, dict[str, int] | None]:
    """The lenient corpus of a table: key, text, label with labels encoded when possible.

    Text and label columns are picked by name unless given; a table with no label column
    raises a ValueError.
    """
    text_col = text_col or column_by_name(df.columns, TEXT_COLUMN_NAMES)
    label_col = label_col or column_by_name(df.columns, LABEL_COLUMN_NAMES)
    if text_col is None:
        raise ValueError("no text column: name one of " + ", ".join(TEXT_COLUMN_NAMES))
    if label_col is None:
        raise ValueError("no label column: name one of " + ", ".join(LABEL_COLUMN_NAMES))
    corpus = select_labeled(df, text_col, label_col, keep=[key_col])
    return normalize_labels(corpus, "label")


def corpus_counts(df: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Table size, corpus size and distinct lower-cased labels in one aggregate."""
    in_corpus = F.col(text_col).isNotNull() & F.col(label_col).isNotNull()
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(in_corpus, F.lit(1))).alias("n_corpus"),
        F.count_distinct(F.when(in_corpus, F.lower(F.col(label_col)))).alias("n_labels"),
    ).withColumn("stratified", F.col("n_labels") > 1)


def detect_text_label_columns(df: DataFrame, exact_threshold: int = 5) -> tuple[str, str]:
    """Pick the text and label columns of a raw table.

    Text: the first column named text, review, content or opinion, else the column with
    the greatest median string length (a null counts as "nan"; ties to the leftmost).
    Label: the first column named label, class, target, deceptive or truthful, else the
    first column other than the text column with at most 5 distinct non-null values.
    Lengths and counts for all columns come from one aggregate each; wide columns are
    ruled out by an approximate distinct count before the exact one. Raises ValueError
    when no label column qualifies.
    """
    cols = df.columns
    text = column_by_name(cols, TEXT_COLUMN_NAMES)
    if text is None:
        medians = df.agg(
            *[F.median(F.length(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("nan")))).alias(f"m{i}") for i, c in enumerate(cols)]
        ).first()
        best = max(range(len(cols)), key=lambda i: (medians[f"m{i}"] if medians[f"m{i}"] is not None else -1.0, -i))
        text = cols[best]
    label = column_by_name(cols, LABEL_COLUMN_NAMES)
    if label is None:
        others = [c for c in cols if c != text]
        approx = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`")).alias(c) for c in others]).first() if others else {}
        narrow = [c for c in others if approx[c] <= 2 * exact_threshold]
        exact = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in narrow]).first() if narrow else {}
        label = next((c for c in narrow if exact[c] <= exact_threshold), None)
        if label is None:
            raise ValueError("no label column: none is named like a label or has at most 5 distinct values")
    return text, label
