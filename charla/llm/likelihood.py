"""A hidden Markov language model of a whole corpus.

The most frequent words are symbols of their own; all rarer ones share a
symbol and are told apart by their corpus counts.  Baum-Welch passes run over
all training documents: every task sums expected counts, Spark adds them up,
and the driver only sees the model.  Texts are scored by the exact scaled
forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charla.llm.scratch import Scratch
from charla.llm.words import blocks, find_words, lower_ascii, word_hashes

FREQUENT_WORDS = 60_000
STATES = 8
STRETCH = 2_048
CELLS = 256_000
FIRST_TEXTS = 600
END = 1  # the end token's key among word hashes


@dataclass
class Vocabulary:
    """The frequent words' hashes in order with their counts, and corpus totals.

    Symbols are places in ``words``, then one for rare words and one for the end.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    ends: int

    @property
    def rare(self) -> int:
        return len(self.words)

    @property
    def unigram(self) -> np.ndarray:
        """Smoothed share of every symbol."""
        rest = max(0, self.tokens - self.ends - int(self.counts.sum()))
        counts = np.concatenate([self.counts, [rest, self.ends]]) + 0.5
        return counts / counts.sum()


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # (states)
    move: np.ndarray  # (states, states)
    emit: np.ndarray  # (symbols, states)

    @classmethod
    def first_guess(cls, unigram: np.ndarray, states: int) -> HiddenMarkovModel:
        """States that rarely change and differ at random."""
        emit = unigram[:, None] * np.random.default_rng(3).gamma(1.0, 1.0, (len(unigram), states))
        move = np.full((states, states), 0.02 / max(1, states - 1))
        np.fill_diagonal(move, 0.98)
        return cls(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def updated(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray, unigram: np.ndarray) -> HiddenMarkovModel:
        """The model that expected counts give; a little of the corpus average keeps every symbol possible."""
        emit = emit + 20 * unigram[:, None] + 1e-12
        return HiddenMarkovModel((start + 0.1) / (start + 0.1).sum(), (move + 0.1) / (move + 0.1).sum(1, keepdims=True), emit / emit.sum(0))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in blocks(batches):
        starts, ends, _ = find_words(data, offsets)
        words, counts = np.unique(word_hashes(lower_ascii(data), starts, ends), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(words.view(np.int64), END)), pa.array(np.append(counts, rows.num_rows))], ["word", "n"]
        )


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Each document as 16-bit symbols, its rare words, and the sums that frequent words give."""
    base = np.log10(vocabulary.counts + 0.5)
    for rows, data, offsets in blocks(batches):
        starts, ends, first = find_words(data, offsets)
        words = word_hashes(lower_ascii(data), starts, ends).view(np.int64)
        symbol = np.minimum(np.searchsorted(vocabulary.words, words), max(0, vocabulary.rare - 1))
        known = vocabulary.words[symbol] == words if vocabulary.rare else np.zeros(len(words), bool)
        symbol[~known] = vocabulary.rare
        total = np.concatenate([[0], np.cumsum(np.where(known, np.append(base, 0)[symbol], 0))])
        count = np.concatenate([[0], np.cumsum(known)])
        # the end token closes every document
        symbols = np.insert(symbol, first[1:], vocabulary.rare + 1).astype("<u2").tobytes()
        place = 2 * (first + np.arange(len(first)))
        rare = words[~known]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(0), rows.column(1),
                pa.array([symbols[a:b] for a, b in zip(place[:-1], place[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(first - count[first], pa.int32()), pa.array(rare)),
                pa.array(np.diff(first) + 1), pa.array(np.diff(count[first])), pa.array(np.diff(total[first])),
            ],
            ["doc_id", "training", "symbols", "rare", "n_tokens", "n_frequent", "frequent_log"],
        )


def _pieces(model: HiddenMarkovModel, texts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray | None, np.ndarray]]:
    """Texts in stretches of ``STRETCH`` symbols with the states at the cuts.

    Each stretch has the state weights at the symbol before it (None at a
    text's start) and the weight of all that follows it by its last state.  They
    come from the stretches' transfer matrices, so cuts lose nothing.
    """
    states = len(model.start)
    cut = [[t[at : at + STRETCH] for at in range(0, len(t), STRETCH)] for t in texts]
    long = [(i, k) for i, parts in enumerate(cut) if len(parts) > 1 for k in range(len(parts))]
    long.sort(key=lambda at: -len(cut[at[0]][at[1]]))
    transfer = {}
    for first in range(0, len(long), CELLS // STRETCH):
        group = long[first : first + CELLS // STRETCH]
        size = np.array([len(cut[i][k]) for i, k in group])
        seen = np.zeros((size[0], len(group)), np.int64)
        for column, (i, k) in enumerate(group):
            seen[: size[column], column] = cut[i][k]
        starts = np.array([k == 0 for _, k in group])
        matrix = np.where(starts[:, None, None], np.eye(states), model.move) * model.emit[seen[0]][:, None, :]
        for t in range(1, size[0]):
            n = int(np.searchsorted(-size, -t, "left"))
            matrix[:n] = (matrix[:n].reshape(-1, states) @ model.move).reshape(n, states, states) * model.emit[seen[t, :n]][:, None, :]
            if t % 12 == 0:
                matrix[:n] /= matrix[:n].max((1, 2), keepdims=True)
        transfer.update(zip(group, matrix / matrix.max((1, 2), keepdims=True)))

    out = []
    for i, parts in enumerate(cut):
        before: list[np.ndarray | None] = [None]
        behind = [np.ones(states)]
        for k in range(1, len(parts)):
            weight = (model.start if k == 1 else before[-1]) @ transfer[i, k - 1]
            before.append(weight / weight.sum())
        for k in range(len(parts) - 1, 0, -1):
            weight = transfer[i, k] @ behind[-1]
            behind.append(weight / weight.max())
        out += zip(parts, before, reversed(behind))
    return out


def expected_counts(model: HiddenMarkovModel, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of whole encoded texts."""
    states = len(model.start)
    start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emit)
    pieces = _pieces(model, [np.frombuffer(t, "<u2") for t in texts])
    pieces.sort(key=lambda piece: -len(piece[0]))
    at = 0
    while at < len(pieces):
        part = pieces[at : at + max(1, CELLS // len(pieces[at][0]))]
        at += len(part)
        size = np.array([len(p) for p, *_ in part])
        active = np.searchsorted(-size, -np.arange(size[0]), "left")  # texts longer than each place
        seen = np.zeros((size[0], len(part)), np.int64)
        for i, (p, *_) in enumerate(part):
            seen[: len(p), i] = p
        goes_on = np.array([before is not None for _, before, _ in part])
        before = np.array([b for _, b, _ in part if b is not None]).reshape(-1, states)
        enter = np.tile(model.start, (len(part), 1))
        enter[goes_on] = before @ model.move
        likely = model.emit[seen]
        ahead, scale = np.empty_like(likely), np.ones((size[0], len(part)))
        for t in range(size[0]):
            n = active[t]
            now = (ahead[t - 1, :n] @ model.move if t else enter) * likely[t, :n]
            scale[t, :n] = now.sum(1)
            ahead[t, :n] = now / scale[t, :n, None]
        behind = np.array([b for *_, b in part])
        behind /= (ahead[size - 1, np.arange(len(part))] * behind).sum(1, keepdims=True)
        for t in range(size[0] - 1, -1, -1):
            n = active[t]
            back = behind[:n] * likely[t, :n] / scale[t, :n, None]
            move += model.move * (ahead[t - 1, :n].T @ back if t else before.T @ back[goes_on])
            ahead[t, :n] *= behind[:n]
            behind[:n] = back @ model.move.T
        start += ahead[0, ~goes_on].sum(0)
        used = np.arange(len(part)) < active[:, None]
        where, weight = seen[used], ahead[used]
        for k in range(states):
            emit[:, k] += np.bincount(where, weight[:, k], len(emit))
    return start, move, emit


def _expect(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel) -> Iterator[pa.RecordBatch]:
    """The counts of one task: a row a symbol, -1 for starts, -2 and on for moves out of a state."""
    total = [np.zeros(len(model.start)), np.zeros_like(model.move), np.zeros_like(model.emit)]
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            for have, more in zip(total, expected_counts(model, batch.column(0).slice(at, 2000).to_pylist())):
                have += more
    start, move, emit = total
    used = np.flatnonzero(emit.sum(1))
    key = np.concatenate([used, [-1], -2 - np.arange(len(start))])
    counts = np.concatenate([emit[used], start[None], move])
    yield pa.RecordBatch.from_arrays([pa.array(key, pa.int32()), *map(pa.array, counts.T.copy())], ["symbol", *(f"s{k}" for k in range(len(start)))])


def log_likelihoods(model: HiddenMarkovModel, texts: list[bytes]) -> np.ndarray:
    """log10 of the probability of each whole encoded text."""
    size = np.array([len(t) // 2 for t in texts])
    order = np.argsort(-size, kind="stable")
    flat = np.frombuffer(b"".join(texts), "<u2")
    begin = (np.cumsum(size) - size)[order]
    active = np.searchsorted(-size[order], -np.arange(size.max()), "left").tolist()
    state, logs = np.empty((len(texts), len(model.start))), np.zeros(len(texts))
    state[:] = model.start * model.emit[flat[begin]]
    for t in range(1, len(active)):
        n = active[t]
        now = (state[:n] @ model.move) * model.emit[flat[begin[:n] + t]]
        if t % 12 == 0:
            scale = now.sum(1)
            logs[:n] += np.log10(scale)
            now /= scale[:, None]
        state[:n] = now
    out = np.empty(len(texts))
    out[order] = logs + np.log10(state.sum(1))
    return out


def _score(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 10_000):
            rows = batch.slice(at, 10_000)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(log_likelihoods(model, rows.column(1).to_pylist()))], ["id", "sequence_log"])


def score_texts(docs: DataFrame, training: str, passes: int = 3, states: int = STATES, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Sequence likelihoods of all rows, from a model of the rows where ``training`` is true.

    Tokens are words outside ASCII white space, A-Z in lower case, then one
    end.  Returns doc_id, the training column, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under smoothed word
    counts) and score (under the hidden Markov model).  NULL and empty texts are
    an end alone; a NULL in the training column counts as false; other columns
    are ignored.  At most ``frequent_words`` (up to 65,000) words get their own
    symbol, which bounds the model; the corpus counts cover every word.
    """
    scratch = Scratch(docs.sparkSession, "likelihood")
    rows = docs.select("doc_id", F.coalesce(F.col(training), F.lit(False)).alias("training"), F.col("text").cast("string").alias("text"))
    counts = rows.filter("training").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = scratch.save(counts, "counts")
    words = counts.filter(F.col("word") != END)
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = (counts.filter(F.col("word") == END).first() or {"n": 0})["n"]
    top = scratch.save(words.orderBy(F.desc("n"), "word").limit(frequent_words), "frequent").toPandas().sort_values("word")
    vocabulary = Vocabulary(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64), tokens, types, ends)

    fields = "training boolean, symbols binary, rare array<bigint>, n_tokens long, n_frequent long, frequent_log double"
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    encoded = rows.mapInArrow(partial(_encode, vocabulary=vocabulary), f"doc_id {doc_id}, {fields}")
    encoded = scratch.save(encoded.withColumn("id", F.monotonically_increasing_id()), "encoded")

    # Some whole texts, drawn by their content, give the states a direction; the passes over all make the model.
    unigram = vocabulary.unigram
    model = HiddenMarkovModel.first_guess(unigram, states)
    learnt = encoded.filter("training").select("symbols")
    draw = learnt.select(F.xxhash64("symbols").alias("draw"))
    few = learnt.withColumn("draw", F.xxhash64("symbols")).join(F.broadcast(draw.distinct().orderBy("draw").limit(FIRST_TEXTS)), "draw", "left_semi")
    few = scratch.save(few.dropDuplicates(["draw"]).orderBy("draw").select("symbols").coalesce(1), "first-texts")
    columns = [f"s{k}" for k in range(states)]
    for texts in [few] * 12 + [learnt] * passes if tokens else ():
        sums = texts.mapInArrow(partial(_expect, model=model), ", ".join(["symbol int", *(f"{c} double" for c in columns)]))
        sums = sums.groupBy("symbol").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().set_index("symbol")
        emit = np.zeros_like(model.emit)
        seen = sums[sums.index >= 0]
        emit[seen.index.to_numpy()] = seen.to_numpy()
        model = model.updated(sums.loc[-1].to_numpy(), sums.loc[[-2 - k for k in range(states)]].to_numpy(), emit, unigram)

    whole = encoded.select("id", "symbols").mapInArrow(partial(_score, model=model), "id long, sequence_log double")
    rare = encoded.select("id", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rare"), F.count("n").alias("n_rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log")
    )
    # Rare words share a symbol; their counts, with room for one unseen word, part its probability.
    rare_types = max(0, types - 1 - vocabulary.rare)
    rare_mass = max(0, tokens - ends - int(vocabulary.counts.sum())) + 0.5 * (rare_types + 1)
    mass = tokens + 0.5 * (types + 1)
    zero = F.lit(0)
    n_rare, rare_log = F.coalesce("n_rare", zero), F.coalesce("rare_log", F.lit(0.0))
    end_log = float(np.log10(ends + 0.5))
    return encoded.drop("symbols", "rare").join(whole, "id").join(rare, "id", "left").select(
        "doc_id",
        F.col("training").alias(training),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare_known", zero) + int(ends > 0)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rare_log + end_log - F.col("n_tokens") * float(np.log10(mass))).alias("base_score"),
        (F.col("sequence_log") + rare_log - n_rare * float(np.log10(rare_mass))).alias("score"),
    )
