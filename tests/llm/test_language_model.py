"""The language model: exact counts, a proper distribution, gradients, and held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from recforge.llm import gru
from recforge.llm.gru import Lanes, Network
from recforge.llm.language_model import score_documents

SCHEMA = "doc_id bigint, text string, row int, word string, held_out string, n int"


def small_network(dtype=np.float64) -> Network:
    rng = np.random.default_rng(0)
    shares = rng.random(90)
    net = Network.start(shares / shares.sum(), 70, 5)
    weights = {k: (w + rng.normal(0, 0.3, w.shape)).astype(dtype) for k, w in net.weights.items()}
    return Network(70, weights, {k: np.full_like(w, 1e-4) for k, w in weights.items()})


def next_words(net: Network, text: list[int]) -> np.ndarray:
    """Probability of every id after each of the text's, by the plain formulas."""
    state, out, h = np.zeros(net.hidden), [], net.hidden
    w = net.weights
    for before in [0, *text[:-1]]:
        own, through = w["inputs"][before].astype(float), state @ w["recurrent"]
        gate = lambda k: 1 / (1 + np.exp(-2 * (own + through)[k * h : (k + 1) * h]))
        new = np.tanh(own[2 * h :] + gate(1) * through[2 * h :])
        state = new + gate(0) * (state - new)
        ones = np.r_[state, 1]
        classes = np.exp(w["classes"] @ ones)
        classes /= classes.sum()
        p = np.r_[np.zeros(net.n_words), classes[net.word_classes :]]
        for c in range(net.word_classes):
            inside = np.exp(w["words"][c * gru.CLASS : min(net.n_words, (c + 1) * gru.CLASS)] @ ones)
            p[c * gru.CLASS : c * gru.CLASS + len(inside)] = classes[c] * inside / inside.sum()
        out.append(p)
    return np.array(out)


def test_scores_equal_the_formulas_in_any_layout():
    rng = np.random.default_rng(1)
    net = small_network()
    docs = [np.r_[rng.integers(1, 90, n), 0].astype(np.int32) for n in [0, 1, 3, 70, 200, 5, 33, 16, 15]]
    wants = []
    for doc in docs:
        p = next_words(net, doc.tolist())
        assert np.allclose(p.sum(1), 1)
        wants.append(np.log(p[np.arange(len(doc)), doc]))
    for n_lanes in (1, 3, 50):
        lanes = Lanes.of(docs, n_lanes)
        logs = net.run(lanes)
        for start, doc, want in zip(lanes.starts, docs, wants):
            assert np.allclose(logs[start : start + len(doc)], want, atol=1e-5)
        assert np.isclose(logs.sum(), sum(w.sum() for w in wants), rtol=1e-5)


def test_learning_follows_the_gradient(monkeypatch):
    """One window: each weight's step, undone for Adagrad, is the numerical gradient."""
    rng = np.random.default_rng(2)
    docs = [np.r_[rng.integers(1, 90, n), 0].astype(np.int32) for n in (6, 4, 9)]
    found = {}

    def learn(self, name, rows, gradient, rate):
        np.add.at(found.setdefault(name, np.zeros_like(self.weights[name])), rows, gradient)

    monkeypatch.setattr(Network, "_learn", learn)
    monkeypatch.setattr(gru, "WINDOW", 32)
    lanes = Lanes.of(docs, 2)
    small_network().run(lanes, 0.1)

    def loss(name: str, at: tuple, by: float) -> float:
        net = small_network()
        net.weights[name][at] += by
        return -sum(np.log(next_words(net, d.tolist())[np.arange(len(d)), d]).sum() for d in docs)

    for name, gradient in found.items():
        places = np.argwhere(np.abs(gradient) > 0.05)
        for at in rng.permutation(places)[:12]:
            at = tuple(at)
            slope = (loss(name, at, 1e-5) - loss(name, at, -1e-5)) / 2e-5
            assert math.isclose(slope, gradient[at], rel_tol=1e-4), name


def made_up_documents(n: int) -> list[tuple[int | None, str | None]]:
    """Invented words in two languages, whose words follow each other in a fixed order most of the time."""
    rng, docs = random.Random(4), []
    for i in range(n):
        words, at = [f"{'ab'[i % 2]}{k}" for k in range(30)], 0
        text = []
        for _ in range(rng.randint(20, 120)):
            at = (at + 1) % 30 if rng.random() < 0.8 else rng.randrange(30)
            text.append(words[at].upper() if rng.random() < 0.2 else words[at])
        docs.append((i, " ".join(text) + f"\nrare{rng.randrange(3000)}"))
    return docs


def test_counts_are_exact_and_context_helps(spark):
    rows = [*made_up_documents(600), (None, "a1 a2"), (None, None), (900, ""), (902, None), (901, " \t"), (5, "b1 new words"), (904, "a3 " * 30_000)]
    held = lambda i: i is not None and i % 5 == 2
    words = {n: (t or "").lower().split() for n, (_, t) in enumerate(rows)}
    counts = Counter(w for n, (i, _) in enumerate(rows) if not held(i) for w in [*words[n], "."])
    total = sum(counts.values())
    want = []
    for n, (i, _) in enumerate(rows):
        own = [*words[n], "."]
        want.append((i, held(i), len(own), sum(counts[w] > 0 for w in own), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)))
    df = spark.createDataFrame([(i, t, 1, "x", "y", 2) for i, t in rows], SCHEMA).repartition(3)
    got = score_documents(df, F.col("doc_id") % 5 == 2, known_words=40, known_counts=50, rate=0.2, chunk=7000).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[2], r[5])
    got = sorted((tuple(r) for r in got), key=key)
    for g, w in zip(got, sorted(want, key=key), strict=True):
        assert g[:5] == w[:5] and math.isclose(g[5], w[5], rel_tol=1e-9)
    unseen = [r for r in got if r[1] and r[0] < 600]
    assert sum(r[6] for r in unseen) > 0.85 * sum(r[5] for r in unseen)  # logarithms: less negative is better


def test_without_training_documents(spark):
    df = spark.createDataFrame([(1, "some words", 1, "", "", 0), (2, None, 1, "", "", 0)], SCHEMA)
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in score_documents(df, F.lit(True)).collect()} == {(0, 0, 0.0, 0.0)}
    assert score_documents(df.where("false"), F.lit(False)).count() == 0
