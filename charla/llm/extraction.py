"""The main text of web pages, by a recurrent labeller of their blocks.

A page is a sequence of leaf blocks.  Each block is a vector of its tag path,
its hashed words and its shape; a bidirectional LSTM reads the whole sequence
and says of each block whether it belongs to the article.  It is trained on a
bounded sample of pages whose markup names its parts, and on the same texts
rearranged into other layouts.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.llm.markup import leaf_blocks
from charla.llm.words import find_words, word_hashes

PATH_SIZE, WORD_SIZE, UNITS = 48, 12, 16
INPUTS = PATH_SIZE + WORD_SIZE + 4
_WORD_VECTORS = np.random.default_rng(5).choice([-1.0, 1.0], (1024, WORD_SIZE)).astype(np.float32)

Block = tuple[tuple[str, ...], str]

# Names that pages give to parts outside the article, and to the article itself.
OUTSIDE = """nav menu navigation breadcrumb header masthead footer copyright legal sidebar aside widget related
recommended ad ads advert advertisement sponsored promo banner cookie consent notice alert popup modal newsletter
subscribe social share form search login signup comment comments reply discussion disqus pagination toolbar tags""".split()
INSIDE = "article main content post entry story body text".split()
OUTSIDE_TAGS = "nav header footer aside form title button dialog menu".split()


def _path_vector(path: tuple[str, ...], known: dict) -> np.ndarray:
    vector = known.get(path)
    if vector is None:
        if len(known) > 20_000:
            known.clear()
        vector = np.zeros(PATH_SIZE, np.float32)
        for name in set(path) - {"<html>", "<body>"}:
            bits = xxhash.xxh64_intdigest(name.encode(), 9)
            vector += np.array([1.0 if bits >> k & 1 else -1.0 for k in range(PATH_SIZE)], np.float32)
        known[path] = vector = vector / 2
    return vector


def block_vectors(blocks: list[Block], known: dict) -> np.ndarray:
    """One input row a block: path, mean word vector, length, and shares of capitals, stops and links."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    if not blocks:
        return out
    raw = [text.encode() for _, text in blocks]
    data = np.frombuffer(b"".join(raw), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    starts, ends, first = find_words(data, offsets)
    codes = (word_hashes(data, starts, ends) % np.uint64(len(_WORD_VECTORS))).astype(np.int64)
    count = np.maximum(np.diff(first), 1)
    # every block has a word, but white space beyond ASCII could leave none
    full = np.flatnonzero(np.diff(first))
    out[:, :PATH_SIZE] = [_path_vector(path, known) for path, _ in blocks]
    if len(full):
        out[full, PATH_SIZE:-4] = np.add.reduceat(_WORD_VECTORS[codes], first[full]) / np.sqrt(count[full])[:, None] / 4
    size = np.diff(offsets)
    share = lambda of: np.add.reduceat(of.astype(np.int64), offsets[:-1]) / size
    out[:, -4] = np.log1p(size) / 4
    out[:, -3] = share((data >= 65) & (data <= 90))
    out[:, -2] = share(data == 46) * 10
    out[:, -1] = ["<a>" in path for path, _ in blocks]
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _run(x: np.ndarray, w: dict, keep: bool = False):
    """An LSTM over (time, sequences, inputs): its outputs, and what training needs."""
    steps, n, _ = x.shape
    gates_in = x @ w["in"] + w["bias"]
    h, c = np.zeros((n, UNITS), x.dtype), np.zeros((n, UNITS), x.dtype)
    out, kept = np.empty((steps, n, UNITS), x.dtype), []
    for t in range(steps):
        z = gates_in[t] + h @ w["back"]
        gate, new = _sigmoid(z[:, : 3 * UNITS]), np.tanh(z[:, 3 * UNITS :])
        i, f, o = gate[:, :UNITS], gate[:, UNITS : 2 * UNITS], gate[:, 2 * UNITS :]
        before, c = c, f * c + i * new
        squashed = np.tanh(c)
        if keep:
            kept.append((h, before, i, f, o, new, squashed))
        h = out[t] = o * squashed
    return out, kept


def _slopes(x: np.ndarray, w: dict, kept: list, slope: np.ndarray) -> dict:
    """Gradients of the LSTM's weights for the gradient of its outputs."""
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    dh = dc = 0
    for t in range(len(x) - 1, -1, -1):
        h, before, i, f, o, new, squashed = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
        grad["in"] += x[t].T @ dz
        grad["back"] += h.T @ dz
        grad["bias"] += dz.sum(0)
        dh, dc = dz @ w["back"].T, dc * f
    return grad


def _turned(x: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each sequence of (time, sequences, ...) backwards; its padding stays behind."""
    t = np.arange(len(x))[:, None]
    return x[np.where(t < size, size - 1 - t, t), np.arange(len(size))]


class BlockLabeller:
    """A bidirectional LSTM with one output a block."""

    def __init__(self, seed: int = 2):
        rng = np.random.default_rng(seed)
        self.ways = [
            {"in": rng.normal(0, 0.1, (INPUTS, 4 * UNITS)), "back": rng.normal(0, 0.2, (UNITS, 4 * UNITS)), "bias": np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)}
            for _ in range(2)
        ]
        self.top = {"w": rng.normal(0, 0.2, 2 * UNITS), "b": np.zeros(1)}

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        size = np.array([len(p) for p in pages])
        x = np.zeros((max(size), len(pages), pages[0].shape[-1]), np.float32)
        for k, page in enumerate(pages):
            x[: len(page), k] = page
        return x, size

    def belongs(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page's block vectors: which blocks belong to the article."""
        out: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        at = 0
        while at < len(order):
            part = order[at : at + 200]
            while len(part) > 1 and len(pages[part[-1]]) * len(part) > 40_000:
                part = part[: len(part) // 2]
            at += len(part)
            x, size = self._padded([pages[k] for k in part])
            ahead, _ = _run(x, self.ways[0])
            back, _ = _run(_turned(x, size), self.ways[1])
            y = np.concatenate([ahead, _turned(back, size)], 2) @ self.top["w"] + self.top["b"]
            for column, k in enumerate(part):
                out[k] = y[: size[column], column] > 0
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 10) -> BlockLabeller:
        """Minimise the log loss of all blocks with Adam."""
        rng = np.random.default_rng(4)
        weights = [*self.ways, self.top]
        first = [{k: np.zeros_like(v) for k, v in w.items()} for w in weights]
        second = [{k: np.zeros_like(v) for k, v in w.items()} for w in weights]
        step = 0
        for _ in range(epochs):
            order = np.argsort([len(p) + rng.uniform(0, 8) for p in pages])
            batches = [order[k : k + 25] for k in range(0, len(order), 25)]
            for batch in (batches[k] for k in rng.permutation(len(batches))):
                step += 1
                x, size = self._padded([pages[k] for k in batch])
                target, _ = self._padded([labels[k][:, None].astype(np.float32) for k in batch])
                there = np.arange(len(x))[:, None] < size
                (ahead, kept), turned = _run(x, self.ways[0], True), _turned(x, size)
                back, kept_back = _run(turned, self.ways[1], True)
                both = np.concatenate([ahead, _turned(back, size)], 2)
                error = (_sigmoid(both @ self.top["w"] + self.top["b"]) - target[:, :, 0]) * there / there.sum()
                slope = error[:, :, None] * self.top["w"]
                grads = [
                    _slopes(x, self.ways[0], kept, slope[:, :, :UNITS]),
                    _slopes(turned, self.ways[1], kept_back, _turned(slope[:, :, UNITS:], size)),
                    {"w": np.einsum("tnk,tn->k", both, error), "b": error.sum(keepdims=True)[0]},
                ]
                for w, g, m, v in zip(weights, grads, first, second):
                    for k in w:
                        m[k] = 0.9 * m[k] + 0.1 * g[k]
                        v[k] = 0.99 * v[k] + 0.01 * g[k] ** 2
                        w[k] = w[k] - 0.015 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-7)
        for way in self.ways:
            for k in way:
                way[k] = way[k].astype(np.float32)
        self.top = {k: v.astype(np.float32) for k, v in self.top.items()}
        return self


def named_parts(blocks: list[Block]) -> np.ndarray | None:
    """Labels of a page whose markup names its article; None if it names none."""
    if not any("<article>" in path or "<main>" in path for path, _ in blocks):
        return None
    outside = {*OUTSIDE, *(f"<{t}>" for t in OUTSIDE_TAGS)}
    return np.array([("<article>" in path or "<main>" in path) and not outside & set(path) for path, _ in blocks])


def other_layout(blocks: list[Block], labels: np.ndarray, rng: random.Random) -> tuple[list[Block], np.ndarray]:
    """The page's texts in a layout made up for training: other tags, names and order of parts."""
    article = [text for (_, text), mine in zip(blocks, labels) if mine]
    if rng.random() < 0.06:  # long articles, so that the states hold over them
        article = [rng.choice(article) for _ in range(rng.randrange(100, 600))] if article else article
    rest = [text for (_, text), mine in zip(blocks, labels) if not mine] or ["..."]
    home = rng.choice([["<article>"], ["<main>"], ["<main>", "<article>"], ["<div>", rng.choice(INSIDE)], ["<div>", "<article>", rng.choice(INSIDE)], ["<main>", "<section>"]])
    out: list[tuple[tuple[str, ...], str, bool]] = []

    def other(inside: list[str]) -> None:
        """A part outside the article, sometimes with long texts of its own."""
        name = rng.choice(OUTSIDE)
        top = rng.choice([[f"<{rng.choice(OUTSIDE_TAGS)}>"], [f"<{rng.choice(OUTSIDE_TAGS)}>", name], *[[rng.choice(["<div>", "<section>", "<ul>", "<p>"]), name]] * 4])
        for _ in range(rng.choice([1, 1, 2, 4, 8])):
            text = rng.choice(article) if article and rng.random() < 0.4 else rng.choice(rest)
            leaf = rng.choice([[], ["<p>"], ["<li>", "<a>"], ["<div>"], ["<a>"], ["<h3>"], ["<label>"]])
            out.append((("<html>", "<body>", *inside, *top, *leaf), text, False))

    for _ in range(rng.randrange(5)):
        other([])
    for k, text in enumerate(article):
        leaf = "<h1>" if k == 0 and rng.random() < 0.7 else rng.choice(["<p>"] * 8 + ["<h2>", "<h3>", "<li>", "<blockquote>", "<div>", "<td>", "<pre>", "<figcaption>"])
        out.append((("<html>", "<body>", *home, leaf, *(["<b>"] if rng.random() < 0.1 else [])), text, True))
        if rng.random() < 0.08:
            other(home)
    for _ in range(rng.randrange(5)):
        other(home if rng.random() < 0.2 else [])
    return [(path, text) for path, text, _ in out], np.array([mine for *_, mine in out])


def train_labeller(pages: DataFrame, sample_pages: int = 500, layouts: int = 3) -> BlockLabeller:
    """Train on at most ``sample_pages`` pages, drawn by a hash of page_id, and ``layouts`` rearrangements of each."""
    ids = pages.select("page_id").filter("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    drawn = pages.join(F.broadcast(ids), "page_id").filter("length(html) < 200000").select(F.col("html").cast("string").alias("html")).collect()
    rng, known, inputs, labels = random.Random(6), {}, [], []
    for html in sorted(r["html"] for r in drawn):
        blocks = leaf_blocks(html)
        mine = named_parts(blocks)
        if mine is None:
            continue
        for part, truth in [(blocks, mine), *(other_layout(blocks, mine, rng) for _ in range(layouts))]:
            if len(part):
                inputs.append(block_vectors(part, known))
                labels.append(truth)
    return BlockLabeller().fit(inputs, labels) if inputs else BlockLabeller()


def _extract(batches: Iterator[pa.RecordBatch], labeller: BlockLabeller) -> Iterator[pa.RecordBatch]:
    known: dict = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 400):
            rows = batch.slice(at, 400)
            blocks = [leaf_blocks(html or "") for html in rows.column(1).to_pylist()]
            mine = labeller.belongs([block_vectors(b, known) for b in blocks])
            texts = [" ".join(text for (_, text), keep in zip(b, m) if keep) for b, m in zip(blocks, mine)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """All rows of ``pages`` without html, with text: the article's blocks joined by one space.

    NULL, empty and unreadable markup gives an empty text.  An existing text
    column is replaced.
    """
    row = F.struct(*[c for c in pages.columns if c not in ("html", "text")]).alias("row")
    rows = pages.select(row, F.col("html").cast("string").alias("html"))
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
    return rows.mapInArrow(partial(_extract, labeller=labeller), schema).select("row.*", "text")
