"""Main text of web pages, by a recurrent block labeller.

A page becomes the sequence of its text blocks. A bidirectional LSTM reads each block's tag path
and words as hashed vectors and decides, in the context of the whole page, whether it belongs to
the article. It is trained on a bounded sample of the pages: their blocks are set into many kinds
of page frames (menus, side bars, notices, comments and so on), where their role is known.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PIECE = re.compile(
    r"([^<]++)|<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe)\b[^>]*+>.*?(?:</\2\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>|(<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
INPUTS = PATH_SIZE + WORD_SIZE + 2
#: Pages from which training takes its blocks, at most.
SAMPLE_PAGES = 200
TRAINING_SEQUENCES = 1500
EPOCHS = 12
#: Blocks that one step of the network holds at once, padding included.
BATCH_BLOCKS = 16_384


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """(tag path, text) of every text block, in page order; scripts, styles and comments are none.

    The path has the open elements' tags and the words of their class, id and role. Inline
    elements don't end a block, and a line break is white space. Character references are
    decoded and white space is made single.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, list[str]]] = []
    texts: list[str] = []

    def end_block() -> None:
        text = "".join(texts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        texts.clear()
        if text:
            found.append((tuple(w for _, words in stack for w in words), text))

    # No tag can end behind the last bracket, so what follows isn't searched for any.
    last, open_ended = page.rfind(">") + 1, False
    for m in PIECE.finditer(page, 0, last):
        if m.lastindex in (1, 6):
            texts.append(m[0])
            continue
        if m[4] is None:
            open_ended = m.end() == last and not m[0].endswith("-->" if m[0].startswith("<!--") else ">" if m[2] is None else (f"</{m[2]}>"))
            continue
        tag = m[4].lower()
        if tag == "br":
            texts.append("\n")
        elif tag in INLINE:
            continue
        elif m[3]:
            end_block()
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if at is not None:
                del stack[at:]
        else:
            end_block()
            if tag not in VOID:
                if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option")):
                    stack.pop()
                names = " ".join(filter(None, (x for n in NAMES.findall(m[5]) for x in n))) if "=" in m[5] else ""
                stack.append((tag, ["<" + tag, *re.findall(r"[a-z]+", names.lower())]))
    if not open_ended:
        texts.append(page[last:].partition("<!--")[0])
    end_block()
    return found


@lru_cache(maxsize=10_000)
def _path_places(path: tuple[str, ...]) -> list[int]:
    """Hashed tags and names; names that training doesn't know all count as the same one."""
    return sorted({crc32((name if name[0] == "<" or name in KNOWN_NAMES else ANY_NAME).encode()) % PATH_SIZE for name in path})


def vectors(page_blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row for each block: hashed tag path, hashed words, length and a constant."""
    rows = np.zeros((len(page_blocks), INPUTS), dtype=np.float32)
    words = [text.encode("utf-8", errors="replace").lower().split() for _, text in page_blocks]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    codes = np.fromiter(map(crc32, chain.from_iterable(words)), dtype=np.int64, count=int(sizes.sum()))
    places = np.repeat(np.arange(len(rows)) * WORD_SIZE, sizes) + codes % WORD_SIZE
    sums = np.bincount(places, 1 - 2 * ((codes >> 16) & 1), minlength=len(rows) * WORD_SIZE)
    rows[:, PATH_SIZE:-2] = sums.reshape(len(rows), WORD_SIZE) / np.maximum(sizes, 1)[:, None]
    rows[:, -2] = np.log1p(sizes) / 5
    rows[:, -1] = 1
    for row, (path, _) in zip(rows, page_blocks):
        row[_path_places(path)] = 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over block vectors, with one output for each block."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {k: draw(INPUTS + HIDDEN, 4 * HIDDEN) for k in ("forward", "backward")} | {"out": draw(2 * HIDDEN + 1)}

    @staticmethod
    def _run(weight: np.ndarray, x: np.ndarray, mask: np.ndarray):
        """Hidden states of one direction (steps first), and what the way back needs."""
        steps, pages, _ = x.shape
        drive = x @ weight[:INPUTS]
        h = c = np.zeros((pages, HIDDEN), dtype=np.float32)
        states, kept = [], []
        for t in range(steps):
            gates = drive[t] + h @ weight[INPUTS:]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = (f * c + i * g) * mask[t]
            kept.append((h, c, i, f, o, g, new))
            c = new
            h = o * np.tanh(c) * mask[t]
            states.append(h)
        return np.stack(states), kept

    @staticmethod
    def _back(weight: np.ndarray, x: np.ndarray, mask: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
        total = np.zeros_like(weight)
        dh = dc = np.zeros_like(slope[0])
        for t in range(len(kept) - 1, -1, -1):
            h, c, i, f, o, g, new = kept[t]
            dh = (dh + slope[t]) * mask[t]
            tanh = np.tanh(new)
            dc = (dc + dh * o * (1 - tanh**2)) * mask[t]
            gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            total[:INPUTS] += x[t].T @ gates
            total[INPUTS:] += h.T @ gates
            dh, dc = gates @ weight[INPUTS:].T, dc * f
        return total

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUTS), dtype=np.float32)
        mask = np.zeros((*x.shape[:2], 1), dtype=np.float32)
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, 1
        return x, mask

    def _both(self, x: np.ndarray, mask: np.ndarray):
        # Padding comes first in the reversed order and leaves the state at zero.
        forward, backward = self._run(self.weights["forward"], x, mask), self._run(self.weights["backward"], x[::-1], mask[::-1])
        states = np.concatenate([forward[0], backward[0][::-1], np.ones_like(mask)], axis=2)
        return states, forward[1], backward[1], _sigmoid(states @ self.weights["out"])

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, batch: int = 50) -> None:
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            for start in range(0, len(pages), batch):
                x, mask = self._padded(pages[start : start + batch])
                truth = np.zeros(x.shape[:2], dtype=np.float32)
                for k, y in enumerate(labels[start : start + batch]):
                    truth[: len(y), k] = y
                states, forward, backward, p = self._both(x, mask)
                slope = (p - truth) * mask[..., 0] / mask.sum()
                ahead = slope[..., None] * self.weights["out"][: 2 * HIDDEN]
                slopes = {
                    "out": np.einsum("tp,tph->h", slope, states),
                    "forward": self._back(self.weights["forward"], x, mask, forward, ahead[..., :HIDDEN]),
                    "backward": self._back(self.weights["backward"], x[::-1], mask[::-1], backward, ahead[::-1, :, HIDDEN:]),
                }
                step += 1
                for k, s in slopes.items():
                    first, second = moments[k]
                    first += 0.1 * (s - first)
                    second += 0.01 * (s**2 - second)
                    self.weights[k] -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, whether each block belongs to the article."""
        found: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            width = max(1, BATCH_BLOCKS // len(pages[order[-1]]))
            group, order = order[-width:], order[:-width]
            p = self._both(*self._padded([pages[k] for k in group]))[3]
            for column, k in enumerate(group):
                found[k] = p[: len(pages[k]), column] > 0.5
        return found


#: Frames in which an article's blocks stand, outermost first.
ARTICLE_FRAMES = [
    "<article", "<main", "<main <article", "<div content", "<div post entry", "<section story", "<div article body", "<div main text",
    "<article <section", "<div container <article", "<div page wrapper <main", "", "<div",
]
ARTICLE_BLOCKS = ["<p", "<p", "<p", "<p", "<p", "<h2", "<h3", "<ul <li", "<ol <li", "<blockquote", "<blockquote <p", "<div", "<pre", "<figure <figcaption", "<table <tr <td"]
#: Frames of all else that a page may hold.
OTHER_FRAMES = [
    "<nav <ul <li", "<nav", "<div menu <ul <li", "<ul nav <li", "<div breadcrumb", "<header", "<header site <div logo", "<header <nav", "<div header",
    "<footer", "<footer <p", "<div footer", "<footer <ul <li", "<aside", "<aside <p", "<aside sidebar <ul <li", "<div sidebar", "<div sidebar <p", "<div widget",
    "<div ad", "<div ads", "<div advert", "<div advertisement <p", "<div sponsored", "<div promo", "<div banner", "<div cookie", "<div cookie notice <p",
    "<div notice", "<div consent", "<div alert", "<div popup modal", "<form", "<form <p", "<form <div", "<div newsletter <form", "<form <button", "<button",
    "<select <option", "<div comments", "<div comments <p", "<section comments <div comment <p", "<div comment", "<div comment <p", "<ol comments <li comment <p",
    "<div related", "<div related <ul <li", "<div share social", "<div tags",
]
KNOWN_NAMES = {name for frame in ARTICLE_FRAMES + OTHER_FRAMES for name in frame.split() if name[0] != "<"}
#: Stands for any name that isn't known.
ANY_NAME = "unknown"


def training_set(pages: list[str], sequences: int = TRAINING_SEQUENCES, seed: int = 11) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Block vectors and labels of made-up pages: the sample's texts, set into known frames."""
    random = np.random.default_rng(seed)
    texts = [t for page in pages for _, t in blocks(page)] or ["text"]
    pick = lambda choices: choices[int(random.integers(len(choices)))]

    def other_frame(marked: bool) -> str:
        # Beside an article that is marked as such, a block under any name is something else.
        if marked and random.random() < 0.5:
            return f"{pick(('<div', '<div', '<section', '<ul'))} {ANY_NAME} {pick(('', '<p', '<p', '<div', '<ul <li', '<h2'))}"
        return pick(OTHER_FRAMES)

    inputs, labels = [], []
    for _ in range(sequences):
        body = pick(("<html <body", "<html <body", "<body", ""))
        frame = pick(ARTICLE_FRAMES)
        marked = frame not in ("", "<div")
        if random.random() < 0.5:
            frame = f"{frame} {ANY_NAME}" if marked and random.random() < 0.5 else f"<div {ANY_NAME} {frame}" if marked else frame
        article = [(f"{body} {frame} {pick(('<h1', '<h1', '<header <h1', '<h2'))}", 1)]
        article += [(f"{body} {frame} {pick(ARTICLE_BLOCKS)}", 1) for _ in range(int(random.integers(1, 12)))]
        if random.random() < 0.3:
            article.insert(int(random.integers(1, len(article) + 1)), (f"{body} {frame} {pick(OTHER_FRAMES)}", 0))
        around = [[(f"{body} {other}", 0)] * int(random.integers(1, 7)) for other in (other_frame(marked) for _ in range(int(random.integers(0, 7))))]
        cut = int(random.integers(len(around) + 1))
        rows = [("<html <head <title", 0)] * int(random.random() < 0.8)
        rows += [r for part in around[:cut] for r in part] + article * int(random.random() < 0.95) + [r for part in around[cut:] for r in part]
        if rows:
            inputs.append(vectors([(tuple(path.split()), pick(texts)) for path, _ in rows]))
            labels.append(np.array([y for _, y in rows], dtype=np.float32))
    return inputs, labels


def fit_labeller(pages: DataFrame) -> BlockLabeller:
    """Train on up to ``SAMPLE_PAGES`` pages, drawn by hash of their id."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = pages.join(F.broadcast(chosen), "page_id", "left_semi").select(F.coalesce("html", F.lit("")).alias("html")).orderBy("html").collect()
    labeller = BlockLabeller()
    labeller.fit(*training_set([r["html"] for r in sample]))
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Columns (page_id, url, text): the article's blocks in page order, joined by line breaks.

    Pages that are null, empty or without an article give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [blocks(x.as_py() or "") for x in part.column("html")]
                kept = labeller.label([vectors(b) for b in found])
                texts = ["\n".join(t for (_, t), k in zip(b, keep) if k) for b, keep in zip(found, kept)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
