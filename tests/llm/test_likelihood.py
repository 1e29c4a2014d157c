"""The sequence model against plain recursions and counts, on texts made up here."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from charla.llm import likelihood


def test_cut_texts_give_the_counts_of_whole_ones(monkeypatch):
    rng = np.random.default_rng(1)
    model = likelihood.HiddenMarkovModel(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(9), 3).T)
    texts = [rng.integers(0, 9, n).astype("<u2") for n in (1, 7, 8, 9, 16, 40, 100)]
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((9, 3))
    for text in texts:
        ahead, behind = [model.start * model.emit[text[0]]], [np.ones(3)]
        for s in text[1:]:
            ahead.append(ahead[-1] @ model.move * model.emit[s])
        for s in text[:0:-1]:
            behind.insert(0, model.move @ (model.emit[s] * behind[0]))
        total = ahead[-1].sum()
        start += ahead[0] * behind[0] / total
        for t, s in enumerate(text):
            emit[s] += ahead[t] * behind[t] / total
            if t:
                move += ahead[t - 1][:, None] * model.move * model.emit[s] * behind[t] / total
    for stretch in (8, 2048):
        monkeypatch.setattr(likelihood, "STRETCH", stretch)
        monkeypatch.setattr(likelihood, "CELLS", 64 if stretch == 8 else 256_000)
        for got, want in zip(likelihood.expected_counts(model, [t.tobytes() for t in texts]), (start, move, emit)):
            np.testing.assert_allclose(got, want, rtol=1e-9, atol=1e-12)


def test_word_counts_and_scores_do_not_depend_on_the_files(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["the", "THE", "aÑo", f"rare{i}", "b"], k=rng.randrange(30))) for i in range(80)] + [None, "", "b " * 5000, "the b", "the b"]
    rows = [(i, t, i % 5 != 1, 0.0) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, learn boolean, score double"

    def scored(parts, order):
        frame = spark.createDataFrame(order, schema).repartition(parts)
        return {r["doc_id"]: r for r in likelihood.score_texts(frame, "learn", frequent_words=3).collect()}

    got, again = scored(1, rows), scored(3, rows[::-1])
    tokens = {i: [w.translate({c: c + 32 for c in range(65, 91)}) for w in (t or "").split()] + [None] for i, t, *_ in rows}
    counts = Counter(w for i, _, learn, _ in rows if learn for w in tokens[i])
    total, types = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words), rel=1e-9)
        assert r["score"] < 0 and again[i]["score"] == pytest.approx(r["score"], rel=1e-6)
