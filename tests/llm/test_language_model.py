from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import recurrent
from strata.llm.language_model import SHAPE, build_vocabulary, count_words, score_texts, train_network
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_probabilities_of_all_next_tokens_add_up_to_one():
    shape = recurrent.Shape(words=10, words_per_class=4, rare_classes=3)
    weights = recurrent.new_weights(shape, np.full(6, 1 / 6))
    state = np.random.default_rng(1).standard_normal((1, recurrent.HIDDEN)).astype(np.float32)
    each = [recurrent.log_probabilities(weights, shape, state, np.array([t]))[0] for t in range(13)]
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-5)


def test_gradients_equal_small_differences():
    shape = recurrent.Shape(words=6, words_per_class=3, rare_classes=2)
    weights = {k: v.astype(np.float64) for k, v in recurrent.new_weights(shape, np.full(4, 0.25)).items()}
    tokens = np.array([[0, 3, 7, 0, 2, 5], [1, 4, 4, 6, 0, 1]])
    h = np.random.default_rng(2).standard_normal((2, recurrent.HIDDEN))
    _, slopes, _ = recurrent._gradients(weights, shape, h, tokens, 0)
    for name, at in [("input", (3, 40)), ("state", (5, 70)), ("class", (2, 1)), ("word", (1, 4, 2)), ("input", (4, 3))]:
        losses = []
        for change in (1e-5, -1e-5):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += change
            losses.append(recurrent._gradients(moved, shape, h, tokens, 0)[0])
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_state_goes_on_across_windows():
    shape = recurrent.Shape(words=10, words_per_class=4, rare_classes=3)
    weights = recurrent.new_weights(shape, np.full(6, 1 / 6))
    rng = np.random.default_rng(3)
    texts = [np.append(rng.integers(1, 13, n), 0) for n in (0, 1, 50, 7, 200)]
    for text, found in zip(texts, recurrent.score(weights, shape, texts, 0)):
        h, last, total = np.zeros((1, recurrent.HIDDEN), np.float32), np.array([0]), 0.0
        for token in text:
            h = recurrent._step(weights, last, h)[0]
            last = np.array([token])
            total += recurrent.log_probabilities(weights, shape, h, last)[0]
        assert found == pytest.approx(total, rel=1e-4)


def test_base_scores_are_exact_and_the_network_beats_them(spark):
    texts = ODD_TEXTS + [f"{'the cat sat on' if i % 2 else 'le chat est la'} {sentence(i, 5)} . " * 8 for i in range(400)]
    docs = documents(spark, texts, score="int", row="int")
    rows = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(rows) == len(texts)

    def tokens(text):
        return ["".join(c.lower() if c < "\x80" else c for c in w) for w in (text or "").split(" ") for w in w.split()] + [None]

    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    better = []
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in own))
        if r.doc_id % 5 == 0 and r.doc_id >= len(ODD_TEXTS):
            better.append(r.score > r.base_score)
    assert sum(better) / len(better) > 0.95


def test_network_learns_from_every_text_of_a_large_corpus(spark):
    texts = documents(spark, [f"word{i} " * 200 for i in range(200)]).selectExpr("doc_id as id", "cast(text as binary) as text")
    vocabulary = replace(build_vocabulary(count_words(texts), 200), tokens=40_000_000)
    start = recurrent.new_weights(SHAPE, np.ones(SHAPE.word_classes + SHAPE.rare_classes))
    moved = (train_network(texts, vocabulary)["input"] != start["input"]).any(axis=1)
    assert moved[1:201].all()


def test_no_rows_and_nothing_to_learn_from(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
    rows = score_texts(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0)]
