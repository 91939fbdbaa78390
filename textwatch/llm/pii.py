"""Personal data in texts: known patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The random field
then labels all tokens that hold a digit or an at sign. Neighbouring tokens share a potential, and
so do repeated ones, however far apart; loopy message passing lets a number that is plainly a
phone number in one place be recognised wherever the document repeats it. The field is trained
on what the patterns find in a bounded sample of the documents.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textwatch.llm.spans import overlap_test

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S++")

#: Documents that the field is trained on, at most.
SAMPLE_DOCS = 3000
EPOCHS = 200
#: Strength of the pull of all weights towards 0.
PRIOR = 0.005
#: Rounds of message passing, and the probability from which a token is reported.
ROUNDS = 8
REPORTED_FROM = 0.9
#: Tokens this close follow one another.
GAP = 2
#: So many equal digits in a row count as a repeat, over several tokens too; numbers have up to 19.
SAME_DIGITS = 7
MOST_DIGITS = 19
SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def luhn(digits: str) -> bool:
    """Whether a digit string's check sum is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every pattern's matches, by kind and start; offsets count code points."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if MARKED.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class Tokens:
    """The marked tokens of several documents and the edges of their random field."""

    document: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: list[list[str]]
    chain: np.ndarray
    skip: np.ndarray
    #: Labels that a token can't have: numbers have no letters, addresses have an at sign.
    barred: np.ndarray


def _features(token: str, before: str) -> list[str]:
    digits = _digits(token)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", token))[:12]
    return ["all", f"shape {shape}", f"digits {min(len(digits), 20)}", f"begins {token[0]}" if not token[0].isalnum() else "begins",
            f"check {13 <= len(digits) <= 19 and luhn(digits)}", f"before {before[-12:].lower()}"]


def marked_tokens(texts: list[str]) -> Tokens:
    """Every token with a digit or an at sign; repeated ones are linked to their last occurrence.

    Numbers may be written in short groups, so the digits of neighbouring tokens are also read as
    one. Where a long row of digits repeats, the tokens that hold the same digits are linked.
    """
    rows, features, chain, barred = [], [], [], []
    skip: dict[tuple[int, int], None] = {}
    for document, text in enumerate(texts):
        if not MARKED.search(text):
            continue
        last: dict[str, int] = {}
        # The last digits up to a token, and the token that each digit is in.
        numbers: dict[str, tuple[str, list[int]]] = {}
        run, owners = "", []
        before, end = "", -10
        for m in TOKEN.finditer(text):
            token = m[0]
            if MARKED.search(token):
                node = len(rows)
                if m.start() - end <= GAP and rows and rows[-1][0] == document:
                    chain.append((node - 1, node))
                else:
                    run, owners = "", []
                digits = _digits(token)
                key = digits if len(digits) >= 6 else token.strip(".,;:!?\"'()[]").lower()
                if len(key) >= 5:
                    if key in last:
                        skip[last[key], node] = None
                    last[key] = node
                rows.append((document, *m.span()))
                features.append(_features(token, before))
                letters = any(map(str.isalpha, token))
                if letters or "@" in token:
                    run, owners = "", []
                else:
                    run = (run + digits)[-MOST_DIGITS:]
                    owners = (owners + [node] * min(len(digits), MOST_DIGITS))[-MOST_DIGITS:]
                if len(run) >= SAME_DIGITS:
                    ending = run[-SAME_DIGITS:]
                    if ending in numbers:
                        same = len(commonprefix([run[::-1], numbers[ending][0][::-1]]))
                        if numbers[ending][1][-1] < owners[-same]:
                            skip.update(dict.fromkeys(zip(numbers[ending][1][-same:], owners[-same:])))
                    numbers[ending] = run, owners
                barred.append((False, "@" not in token, letters, letters, letters))
                end = m.end()
            before = token
    document, start, stop = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    return Tokens(document, start, stop, features, *(np.array(e, dtype=np.int64).reshape(-1, 2) for e in (chain, list(skip))), np.array(barred, dtype=bool).reshape(-1, len(LABELS)))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


@dataclass
class RandomField:
    """Weights of the features, and the potentials between neighbours and between repeats."""

    weights: dict[str, list[float]]
    chain: list[list[float]]
    skip: list[list[float]]

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Each token's label probabilities after loopy message passing."""
        nothing = [0.0] * len(LABELS)
        own = np.array([np.sum([self.weights.get(f, nothing) for f in fs], axis=0) for fs in tokens.features]).reshape(-1, len(LABELS)) - 50.0 * tokens.barred
        edges = np.concatenate([tokens.chain, tokens.skip])
        potential = np.concatenate([np.repeat(np.array(p)[None], len(e), axis=0) for p, e in ((self.chain, tokens.chain), (self.skip, tokens.skip))])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        messages = np.zeros((len(source), len(LABELS)))
        half = len(edges)
        for _ in range(ROUNDS if half else 0):
            belief = own.copy()
            np.add.at(belief, target, messages)
            # What a token tells another leaves out what it heard from it.
            told = belief[source] - np.roll(messages, half, axis=0)
            new = _log_softmax(np.logaddexp.reduce(told[:, :, None] + potential, axis=1))
            messages = 0.5 * messages + 0.5 * new
        np.add.at(own, target, messages)
        return np.exp(_log_softmax(own))


def fit(texts: list[str]) -> RandomField:
    """Train on the patterns' matches, by gradient ascent on the pseudo-likelihood."""
    tokens = marked_tokens(texts)
    truth = np.zeros(len(tokens.start), dtype=np.int64)
    first = np.searchsorted(tokens.document, np.arange(len(texts) + 1))
    for document, text in enumerate(texts):
        low, high = first[document], first[document + 1]
        for kind, start, end in pattern_spans(text) if low < high else []:
            inside = (tokens.start[low:high] < end) & (tokens.end[low:high] > start)
            truth[low:high][inside] = LABELS.index(kind)
    truth[tokens.barred[np.arange(len(truth)), truth]] = 0
    names = {f: i for i, f in enumerate(sorted({f for fs in tokens.features for f in fs}))}
    owner = np.repeat(np.arange(len(truth)), [len(fs) for fs in tokens.features])
    feature = np.array([names[f] for fs in tokens.features for f in fs], dtype=np.int64)
    size = len(LABELS)
    weights, pairs = np.zeros((len(names), size)), [np.zeros((size, size)), np.zeros((size, size))]
    squares = [np.full_like(w, 1e-6) for w in (weights, *pairs)]
    goal = np.eye(size)[truth]
    for _ in range(EPOCHS if len(truth) else 0):
        odds = -50.0 * tokens.barred
        np.add.at(odds, owner, weights[feature])
        for pair, edges in zip(pairs, (tokens.chain, tokens.skip)):
            np.add.at(odds, edges[:, 1], pair[truth[edges[:, 0]]])
            np.add.at(odds, edges[:, 0], pair.T[truth[edges[:, 1]]])
        slope = goal - np.exp(_log_softmax(odds))
        slopes = [np.zeros_like(weights)]
        np.add.at(slopes[0], feature, slope[owner])
        for edges in (tokens.chain, tokens.skip):
            s = np.zeros((size, size))
            np.add.at(s, truth[edges[:, 0]], slope[edges[:, 1]])
            np.add.at(s.T, truth[edges[:, 1]], slope[edges[:, 0]])
            slopes.append(s)
        for w, s, q in zip((weights, *pairs), slopes, squares):
            s -= PRIOR * w
            q += s**2
            w += s / np.sqrt(q)
    return RandomField({f: weights[i].tolist() for f, i in names.items()}, pairs[0].tolist(), pairs[1].tolist())


def fit_sample(docs: DataFrame) -> RandomField:
    """Train on up to ``SAMPLE_DOCS`` documents with a digit or an at sign, drawn by hash, in one task."""
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = fit([t.as_py() or "" for batch in batches for t in batch.column("text")])
        yield pa.RecordBatch.from_arrays([pa.array([json.dumps(field.__dict__)])], names=["field"])

    sample = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").repartition(1)
    found = sample.mapInArrow(run, "field string").first()
    return RandomField(**json.loads(found["field"])) if found else RandomField({}, [[0.0] * 5] * 5, [[0.0] * 5] * 5)


def find_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """Columns (doc_id, patterns, added): spans (kind, start, end) of the patterns and of the field.

    The field's spans never overlap a pattern's; neighbouring tokens of one kind are one span. Null
    and empty texts have none.
    """

    def added(texts: list[str], known: list[list[tuple]]) -> list[list[tuple]]:
        spans: list[list[tuple]] = [[] for _ in texts]
        tokens = marked_tokens(texts)
        if not len(tokens.start):
            return spans
        chances = field.probabilities(tokens)
        follows = set(tokens.chain[:, 1].tolist())
        covered = [overlap_test(spans) for spans in known]
        for node in np.flatnonzero(chances[:, 1:].max(axis=1) >= REPORTED_FROM).tolist():
            document, start, end = int(tokens.document[node]), int(tokens.start[node]), int(tokens.end[node])
            if covered[document](start, end):
                continue
            kind = LABELS[int(chances[node].argmax())]
            own = spans[document]
            if own and node in follows and own[-1][0] == kind and start - own[-1][2] <= GAP:
                start = own.pop()[1]
            own.append((kind, start, end))
        return spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.as_py() or "" for t in part.column("text")]
                known = [pattern_spans(t) for t in texts]
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in rows], _SPAN_TYPE) for rows in (known, added(texts, known))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "patterns", "added"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, patterns {SPANS}, added {SPANS}")
