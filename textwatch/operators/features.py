"""TF-IDF n-gram features, in long form for SQL and as Spark ML stages for models.

Terms are 1..n-grams of the lower-cased tokens left after stop words are removed, so
bigrams bridge removed words ("room was clean" gives "room clean"). The vocabulary is the
``max_features`` terms with most total occurrences in the training rows, ties broken by
term in code-point order, indexed alphabetically. IDF is the smoothed
``ln((1 + n) / (1 + df)) + 1`` over the training rows, where Spark's own ``IDF`` stage
would omit the ``+ 1``; weights are count x idf scaled to unit L2 length per document.

The vocabulary and idf reach the driver: both are bounded by ``max_features``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textwatch.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from textwatch.functions.text import ngrams, ngrams_sql, remove_stop_words, stop_filter_sql, tokenize, tokens_sql

# Sketches that the first merging step of the approximate vocabulary leaves.
MERGED_SKETCHES = 256


@dataclass(frozen=True)
class TermSpec:
    """How text becomes terms."""

    stop_words: tuple[str, ...] = tuple(SPARK_ENGLISH_STOP_WORDS)
    ngram_min: int = 1
    ngram_max: int = 2


@dataclass(frozen=True)
class FeatureSpec:
    """Terms plus the vocabulary cap."""

    terms: TermSpec = field(default_factory=TermSpec)
    max_features: int = 20_000


def filtered_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens", spec: TermSpec = TermSpec()) -> DataFrame:
    return df.withColumn(out, remove_stop_words(tokenize(text_col), spec.stop_words))


def add_terms(df: DataFrame, text_col: str = "text", out: str = "terms", spec: TermSpec = TermSpec()) -> DataFrame:
    """Add the array of n-gram terms of a text column.

    Tokens are computed once into a helper column; Catalyst keeps that projection rather
    than inlining the regex into each use.
    """
    return (
        df.withColumn("_tok", remove_stop_words(tokenize(text_col), spec.stop_words))
        .withColumn(out, ngrams("_tok", spec.ngram_min, spec.ngram_max))
        .drop("_tok")
    )


def terms_stage(spec: TermSpec, text_col: str = "text", out: str = "_terms") -> SQLTransformer:
    """The same term extraction as a saveable, stream-safe Spark ML stage.

    Null text gives an empty term array (a zero vector that scores by the intercept), so
    the stage is safe whatever order the optimizer evaluates filters in.
    """
    tok = stop_filter_sql(tokens_sql(f"coalesce(`{text_col}`, '')"), spec.stop_words)
    grams = ngrams_sql("_tok", spec.ngram_min, spec.ngram_max)
    inner = f"SELECT *, {tok} AS _tok FROM __THIS__"
    return SQLTransformer(statement=f"SELECT *, {grams} AS {out} FROM ({inner})")


def explode_terms(terms_df: DataFrame, terms_col: str = "terms", *keep: str, distinct: bool = False) -> DataFrame:
    """One row per term occurrence (or per distinct term of a row with ``distinct``).

    ``explode_outer`` plus a null filter, rather than ``explode``: for a plain explode the
    optimizer infers a ``size(terms) > 0`` filter that re-evaluates the whole tokenizer
    expression a second time, row by row, which is many times slower than the projection.
    """
    arr = F.array_distinct(terms_col) if distinct else F.col(terms_col)
    return terms_df.select(*keep, F.explode_outer(arr).alias("term")).where(F.col("term").isNotNull())


def term_occurrences(terms_df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Total occurrences per term (map-side partial counts, then one shuffle by term)."""
    return (
        explode_terms(terms_df, terms_col)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def build_vocabulary(terms_df: DataFrame, max_features: int = 20_000, terms_col: str = "terms") -> DataFrame:
    """The top ``max_features`` terms by occurrences (ties by term), indexed alphabetically.

    The top-k runs as a bounded per-partition take-ordered, so at most ``max_features``
    rows per task move; the final index window sees only the kept terms.
    """
    top = (
        term_occurrences(terms_df, terms_col)
        .orderBy(F.desc("occurrences"), F.asc("term"))
        .limit(max_features)
    )
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        "occurrences",
    )


def group_term_counts(terms_df: DataFrame, *by: str, terms_col: str = "terms") -> DataFrame:
    """``by..., term, occurrences, df`` of each group's rows, from one pass over the terms."""
    occurrences = F.transform(terms_col, lambda t: F.struct(t.alias("term"), F.lit(0).alias("first")))
    rows = F.transform(F.array_distinct(terms_col), lambda t: F.struct(t.alias("term"), F.lit(1).alias("first")))
    entries = terms_df.select(*by, F.explode_outer(F.concat(occurrences, rows)).alias("_e")).where(F.col("_e").isNotNull())
    count = lambda first: F.count(F.when(F.col("_e.first") == first, 1))
    return entries.groupBy(*by, F.col("_e.term").alias("term")).agg(count(0).alias("occurrences"), count(1).alias("df"))


def vocabulary_idf(terms_df: DataFrame, max_features: int = 20_000, terms_col: str = "terms") -> DataFrame:
    """``term, df, idf`` of the vocabulary that ``build_vocabulary`` gives, from one pass over the terms."""
    top = group_term_counts(terms_df, terms_col=terms_col).orderBy(F.desc("occurrences"), F.asc("term")).limit(max_features)
    n = terms_df.count()
    return top.select("term", "df", (F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


#: Groups are first ranked in so many parts, so that no task ranks all terms of a group.
RANK_PARTS = 64


def top_terms_by(terms_df: DataFrame, by: str, max_features: int = 20_000, terms_col: str = "terms") -> DataFrame:
    """``by, term`` for the vocabulary that each group's rows would give by the rule of ``build_vocabulary``.

    Each part of a group keeps its own top terms; only those are ranked together.
    """
    counts = explode_terms(terms_df, terms_col, by).groupBy(by, "term").agg(F.count(F.lit(1)).alias("_n"))
    order = [F.desc("_n"), F.asc("term")]
    parts = counts.withColumn("_part", F.pmod(F.xxhash64("term"), F.lit(RANK_PARTS)))
    in_part = parts.withColumn("_rank", F.row_number().over(Window.partitionBy(by, "_part").orderBy(*order))).where(F.col("_rank") <= max_features)
    ranked = in_part.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("_rank") <= max_features)
    return ranked.select(by, "term")


def document_frequency(terms_df: DataFrame, vocab: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Training rows holding each vocabulary term at least once."""
    return (
        explode_terms(terms_df, terms_col, distinct=True)
        .join(F.broadcast(vocab.select("term")), "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def idf_table(terms_df: DataFrame, vocab: DataFrame, terms_col: str = "terms", n: int | None = None) -> DataFrame:
    """``term, df, idf`` with idf = ln((1 + n) / (1 + df)) + 1 over the rows of ``terms_df``."""
    n = terms_df.count() if n is None else n
    dfreq = document_frequency(terms_df, vocab, terms_col)
    return (
        vocab.select("term")
        .join(dfreq, "term", "left")
        .select(
            "term",
            F.coalesce("df", F.lit(0)).cast("long").alias("df"),
            (F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.coalesce("df", F.lit(0)))) + F.lit(1.0)).alias("idf"),
        )
    )


def term_counts(terms_df: DataFrame, vocab_terms: DataFrame, keys: Sequence[str], terms_col: str = "terms") -> DataFrame:
    """Occurrences of each vocabulary term per input row, in long form.

    Each row is counted where it stands, so nothing is shuffled and a repeated row repeats
    its output. The vocabulary, bounded by ``max_features``, goes through the driver.
    """
    vocabulary = [r["term"] for r in vocab_terms.select("term").collect()]
    entries = _vector_entries(terms_df, vocabulary, [1.0] * len(vocabulary), keys, terms_col, unit=False)
    return entries.select(*keys, "term", F.col("_value").cast("long").alias("n"))


def tfidf_long(terms_df: DataFrame, idf: DataFrame, keys: Sequence[str], terms_col: str = "terms") -> DataFrame:
    """Unit-length tf-idf weights per input row and vocabulary term, in long form.

    Like ``term_counts``, this works on each row where it stands.
    """
    rows = idf.select("term", "idf").collect()
    entries = _vector_entries(terms_df, [r["term"] for r in rows], [r["idf"] for r in rows], keys, terms_col)
    return entries.select(*keys, "term", F.col("_value").alias("weight"))


def _vector_entries(terms_df: DataFrame, vocabulary: list[str], idf: list[float], keys: Sequence[str], terms_col: str, unit: bool = True) -> DataFrame:
    """``keys..., term, _value`` for the entries of each row's term vector."""
    vectors = terms_df.select(*keys, F.coalesce(F.col(terms_col), F.array().cast("array<string>")).alias("_terms"))
    if not vocabulary:
        return vectors.where(F.lit(False)).select(*keys, F.lit("").alias("term"), F.lit(0.0).alias("_value"))
    stages = vector_stages(vocabulary, idf, out="_features")
    for stage in stages if unit else stages[:1]:
        vectors = stage.transform(vectors)
    vector = F.unwrap_udt("_features" if unit else "_tf")
    # An outer explode, for the reason given at explode_terms.
    entries = vectors.select(*keys, vector["indices"].alias("_at"), vector["values"].alias("_value")).select(
        *keys, F.explode_outer(F.arrays_zip("_at", "_value")).alias("_entry")
    )
    terms = terms_df.sparkSession.createDataFrame(list(enumerate(vocabulary)), "_at int, term string")
    return (
        entries.where(F.col("_entry").isNotNull())
        .select(*keys, "_entry.*")
        .join(F.broadcast(terms), "_at")
        .select(*keys, "term", "_value")
    )


def vector_stages(vocabulary: list[str], idf: list[float], terms_col: str = "_terms", out: str = "_features") -> list:
    """Spark ML stages from a term array to the unit tf-idf vector."""
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=terms_col, outputCol="_tf")
    return [counts, *weight_stages(idf, out)]


def weight_stages(idf: list[float], out: str = "_features") -> list:
    """Spark ML stages from the term counts ``_tf`` to the unit tf-idf vector."""
    scale = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="_tf", outputCol="_tfidf")
    return [scale, Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)]


def vector_idf(vectors: DataFrame, n: int) -> list[float]:
    """The idf of every entry of the term counts ``_tf`` of ``n`` rows, by the rule of ``idf_table``.

    Spark's ``IDF`` counts the rows that hold each term, without a row for every term of a text.
    """
    return [math.log((1.0 + n) / (1.0 + df)) + 1.0 for df in IDF(inputCol="_tf").fit(vectors).docFreq]


def approx_vocabulary(terms_df: DataFrame, max_features: int = 20_000, tracked: int = 98_304, terms_col: str = "terms") -> DataFrame:
    """Approximate top-``max_features`` terms from frequent-item sketches of bounded size.

    Every task sketches its own rows, tracking at most ``tracked`` terms; the sketches are
    merged in two steps, so no task reads those of all others. An estimate is never too low,
    and too high by at most ``3.5 * 0.75 / tracked`` of all occurrences (0.003 % by default).
    Terms rarer than twice that may be left out. Returns ``term, term_index, est`` for the
    largest estimates, indexed alphabetically.
    """
    occurrences = explode_terms(terms_df, terms_col).withColumn("_part", F.spark_partition_id() % MERGED_SKETCHES)
    sketches = occurrences.groupBy("_part").agg(F.expr(f"approx_top_k_accumulate(term, {tracked})").alias("_sketch"))
    # Grouped, since without rows there is nothing to merge.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(_sketch, {max_features})")).alias("_top"))
    return top.select(
        F.col("_top.item").alias("term"),
        (F.row_number().over(Window.orderBy("_top.item")) - 1).cast("int").alias("term_index"),
        F.col("_top.count").cast("long").alias("est"),
    )
