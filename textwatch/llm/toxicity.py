"""Toxicity scores by multiple-instance learning.

Labels say whether a document is toxic, not which sentence makes it so. Each sentence gets a
logistic score from its words, and a document is toxic unless all its sentences are clean:
the noisy-or 1 - (1 - p1)(1 - p2)... Training this against the documents' labels teaches the
sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 1500
#: Features of fewer training documents get no weight.
MIN_WORD_DOCS = 8
STEPS = 250
L1 = 0.3
TOXIC_FROM = 0.3

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Besides themselves, words count by their beginnings of these lengths, which inflected and compound forms share.
PREFIXES = (5, 6, 7, 8)
#: Words whose weight one worker remembers; the memo starts anew beyond that.
MEMO_WORDS = 500_000


def features(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(word[:k] + "-" for k in PREFIXES if len(word) > k)]


def sentences(text: str) -> Iterator[tuple[set[str], int, int]]:
    """(different words, start, end) of every sentence that has a word, in lower case."""
    for m in SENTENCE.finditer(text.lower()):
        words = set(WORD.findall(m[0]))
        if words:
            yield words, *m.span()


@dataclass
class SentenceModel:
    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.memo: dict[str, float] = {}

    def word_weight(self, word: str) -> float:
        """The summed weights of a word's features."""
        found = self.memo.get(word)
        if found is None:
            if len(self.memo) > MEMO_WORDS:
                self.memo.clear()
            found = self.memo[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def sentence_scores(self, text: str) -> list[tuple[float, int, int]]:
        """(log odds, start, end) of every sentence that has a word."""
        return [(self.bias + sum(map(self.word_weight, words)), start, end) for words, start, end in sentences(text)]


def fit(texts: list[str], toxic: list[int], shares: list[float]) -> SentenceModel:
    """Fit feature weights to documents' labels, by proximal gradient steps on the noisy-or likelihood.

    ``shares`` weighs the documents, so that a sample with other class sizes than the corpus
    still gives the corpus's probabilities.
    """
    seen: Counter = Counter()
    for text in texts:
        seen.update({f for words, _, _ in sentences(text) for w in words for f in features(w)})
    vocabulary = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= MIN_WORD_DOCS))}
    del seen
    owners, places, known = array("i"), array("i"), array("i")
    for document, text in enumerate(texts):
        for words, _, _ in sentences(text):
            ids = [vocabulary[f] for w in words for f in features(w) if f in vocabulary]
            places.extend([len(owners)] * len(ids))
            known.extend(ids)
            owners.append(document)
    owner, at, word = (np.array(x, dtype=np.int64) for x in (owners, places, known))
    label = np.asarray(toxic, dtype=np.float64)
    share = np.asarray(shares) / max(np.mean(shares or [1.0]), 1e-9)
    weights, bias = np.zeros(len(vocabulary)), -5.0
    square, bias_square = np.full(len(vocabulary), 1e-8), 1e-8
    for _ in range(STEPS if len(owner) else 0):
        odds = bias + np.bincount(at, weights[word], minlength=len(owner))
        clean = np.bincount(owner, np.logaddexp(0, odds), minlength=len(label))
        # The likelihood's slope: sentences of clean documents go down, those of toxic ones up.
        push = share * np.where(label == 1, -1 / np.expm1(np.maximum(clean, 1e-6)), 1.0)
        slope = push[owner] / (1 + np.exp(-odds))
        step = np.bincount(word, slope[at], minlength=len(vocabulary))
        square += step**2
        bias_square += slope.sum() ** 2
        rate = 0.5 / np.sqrt(square)
        weights -= rate * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * L1, 0)
        bias -= 0.5 * slope.sum() / np.sqrt(bias_square)
    return SentenceModel({w: float(weights[i]) for w, i in vocabulary.items() if weights[i]}, float(bias))


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Columns (text, toxic, share) of up to ``per_class`` labelled documents of each class.

    They are drawn by hash; ``share`` is the number of labels that each stands for.
    """
    classes = []
    for toxic in (0, 1):
        rows = labels.where(F.col("toxic") == toxic).select("doc_id", "toxic")
        share = max(1.0, rows.count() / per_class)
        classes.append(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).withColumn("share", F.lit(share)))
    return docs.select("doc_id", "text").join(F.broadcast(classes[0].union(classes[1])), "doc_id").select("text", "toxic", "share")


def fit_sample(sample: DataFrame) -> SentenceModel:
    """Fit on a bounded sample (text, toxic, share), in one task; only the weights reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(t.as_py() or "", y.as_py(), n.as_py()) for batch in batches for t, y, n in zip(*(batch.column(c) for c in ("text", "toxic", "share")))]
        model = fit(*(list(column) for column in zip(*rows))) if rows else SentenceModel({}, -10.0)
        # The bias has no feature.
        names, values = [None, *model.weights], [model.bias, *model.weights.values()]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.float64())], names=["feature", "weight"])

    rows = sample.repartition(1).mapInArrow(run, "feature string, weight double").collect()
    weights = {r["feature"]: r["weight"] for r in rows}
    return SentenceModel(weights, weights.pop(None, 0.0))


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Columns (doc_id, score, n_toxic_sentences, worst_start, worst_end) of every whole text.

    Offsets count the lower-case text's code points and are null where no sentence has a word;
    such texts, null ones included, score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.log(TOXIC_FROM / (1 - TOXIC_FROM))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = model.sentence_scores(text.as_py() or "")
                odds = np.array([s[0] for s in found])
                worst = found[int(odds.argmax())][1:] if found else (None, None)
                rows.append((float(-np.expm1(-np.logaddexp(0, odds).sum())), int((odds >= least).sum()), *worst))
            kinds = [pa.float64(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "score", "n_toxic_sentences", "worst_start", "worst_end"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, n_toxic_sentences long, worst_start long, worst_end long")
