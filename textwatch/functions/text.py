"""Column expressions for cleaning and tokenising review text.

Everything here builds JVM-side expressions, so the work stays inside Spark's
code generation (higher-order array functions are interpreted, but still run in
the executors without Python). The same builders produce SQL text for use in
``SQLTransformer`` stages, so saved models and ad-hoc queries tokenise alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from textwatch.functions.stopwords import SPARK_ENGLISH_STOP_WORDS

# The 29 code points that Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A token is a run of two or more Unicode letters, digits or underscores. Java's \w is
# ASCII-only, so the classes are spelled out; combining marks end a token.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (the 29 code points above)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True for null text or text that is empty after stripping white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == F.lit(""))


def hotel_key(col: Column | str) -> Column:
    """Canonical hotel slug: stripped, lower-cased, '_' read as '-'."""
    return F.translate(F.lower(strip_ws(col)), "_", "-")


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokens_sql(text_sql: str) -> str:
    """SQL for the lower-cased token array of a text expression."""
    return f"regexp_extract_all(lower({text_sql}), {_sql_string(TOKEN_PATTERN)}, 0)"


def stop_filter_sql(tokens: str, stop_words: Sequence[str]) -> str:
    """SQL keeping the tokens that are not stop words, in order, with repeats."""
    if not stop_words:
        return tokens
    words = ", ".join(_sql_string(w) for w in stop_words)
    return f"filter({tokens}, t -> NOT t IN ({words}))"


def ngrams_sql(tokens: str, ngram_min: int = 1, ngram_max: int = 2) -> str:
    """SQL for all n-grams, n in [ngram_min, ngram_max], space-joined.

    All 1-grams come first in token order, then all 2-grams, and so on. An array shorter
    than n yields no n-gram of that size.
    """
    if ngram_min < 1 or ngram_max < ngram_min:
        raise ValueError(f"bad n-gram range ({ngram_min}, {ngram_max})")
    parts = []
    for n in range(ngram_min, ngram_max + 1):
        if n == 1:
            parts.append(tokens)
        elif n == 2:
            width = f"greatest(size({tokens}) - 1, 0)"
            parts.append(f"zip_with(slice({tokens}, 1, {width}), slice({tokens}, 2, {width}), (a, b) -> concat_ws(' ', a, b))")
        else:
            parts.append(
                f"CASE WHEN size({tokens}) >= {n} THEN "
                f"transform(sequence(1, size({tokens}) - {n - 1}), "
                f"i -> array_join(slice({tokens}, i, {n}), ' ')) "
                f"ELSE CAST(array() AS array<string>) END"
            )
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"


def tokenize(text: Column | str) -> Column:
    """Lower-cased word tokens of two or more letters, digits or underscores."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens: Column | str, stop_words: Sequence[str] = SPARK_ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    if not stop_words:
        return c
    stop = list(stop_words)
    return F.filter(c, lambda t: ~t.isin(stop))


def _gram_at(tokens: Column, n: int):
    return lambda i: F.array_join(F.slice(tokens, i, F.lit(n)), " ")


def ngrams(tokens: Column | str, ngram_min: int = 1, ngram_max: int = 2) -> Column:
    """All n-grams of a token array for n in [ngram_min, ngram_max].

    Pass a column (see ``features.add_terms``), not a token expression: an expression is
    evaluated once per reference. Bigrams zip the array with itself shifted by one.
    """
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    parts = []
    for n in range(ngram_min, ngram_max + 1):
        if n == 1:
            parts.append(c)
            continue
        if n == 2:
            width = F.greatest(F.size(c) - F.lit(1), F.lit(0))
            parts.append(F.zip_with(F.slice(c, 1, width), F.slice(c, 2, width), lambda a, b: F.concat_ws(" ", a, b)))
            continue
        grams = F.transform(F.sequence(F.lit(1), F.size(c) - F.lit(n - 1)), _gram_at(c, n))
        parts.append(F.when(F.size(c) >= n, grams).otherwise(F.array().cast("array<string>")))
    return parts[0] if len(parts) == 1 else F.concat(*parts)
