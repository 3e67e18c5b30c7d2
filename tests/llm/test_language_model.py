"""Counts and unigram scores against a plain count, and what the mixture gains."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import block_counts, language_model as lm


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def made_up(rng):
    """A text made up for the test, in which each word strongly suggests the next."""
    words, word = [], rng.randrange(300)
    for _ in range(rng.randint(1, 60)):
        words.append(f"W{word}")
        word = (word * 7 + rng.choice([1, 1, 1, 2])) % 300
    return " ".join(words)


@pytest.mark.parametrize("block_bytes", [5000, 10**9])
def test_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(block_counts, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    texts = [None, "", " \n", "unheard-of", "W1\tw2  W3", *(made_up(rng) for _ in range(900))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    found = {r.doc_id: r for r in lm.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in tokens(t))
    total, distinct = counts.total(), len(counts)
    assert len(found) == len(texts)
    gain = 0.0
    for i, t in enumerate(texts):
        r, words = found[i], tokens(t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert r.unigram_score == pytest.approx(base)
        assert r.score < 0
        gain += (r.score - r.unigram_score) * (i % 3 == 0)
    assert gain > 300 * 20  # held-out texts are far likelier than by single words


def test_weights_find_the_mixture_behind_the_events():
    rng = np.random.default_rng(0)
    parts = rng.dirichlet([1, 1, 1], 200)
    buckets = np.arange(200) % 2 + 3
    true = np.array([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]])
    chance = (true[buckets - 3] * parts).sum(axis=1)
    # Many draws of which source spoke, with what all sources give the drawn event.
    sources = np.eye(3)[np.array([rng.choice(3, p=true[b - 3]) for b in buckets.repeat(50)])]
    weights = lm.learn_weights(np.ones(len(sources)), sources * 0.9 + 0.02, buckets.repeat(50), rounds=200)
    assert np.allclose(weights[3:5], true, atol=0.06) and (chance > 0).all()
    assert np.allclose(weights.sum(axis=1), 1)


def test_no_learning_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.train_tokens for r in lm.score_documents(docs, F.lit(False)).collect()] == [0, 0]
    assert lm.score_documents(docs.limit(0), F.lit(True)).count() == 0
