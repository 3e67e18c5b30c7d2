"""The network's gradients, its independence of batching, and held-out accuracy."""

import random

import numpy as np

from orderlens.llm import byte_classifier as bc


def made_up(rng, good):
    """Text made up for the test: plain words, or words with symbols behind them."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(12, 90))]
    return " ".join(w if good else w + rng.choice(["$$$", "!!", "%%"]) for w in words).capitalize()


def test_gradients_match_differences():
    network = bc.ByteNetwork(width=3, filters=4, hidden=5, seed=1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    texts, labels = [b"some text", b"", b"another, longer text here"], np.array([1.0, 0.0, 1.0])
    found = network._gradients(texts, labels)
    rng = np.random.default_rng(0)

    def loss():
        answers = [network.strongest(t) for t in texts]
        p = network._combine(np.array(answers))[2]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, weight in network.weights.items():
        for _ in range(6):
            at = tuple(rng.integers(n) for n in weight.shape)
            before, step = weight[at], 1e-6
            weight[at] = before + step
            up = loss()
            weight[at] = before - step
            down = loss()
            weight[at] = before
            assert abs((up - down) / (2 * step) - found[name][at]) < 1e-5


def test_scores_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(3)
    texts = [b"", b"a", *(made_up(rng, i % 2).encode() for i in range(40))]
    network = bc.ByteNetwork(seed=2)
    whole = network.score(texts)
    assert np.allclose(whole, [network.score([t])[0] for t in texts], atol=1e-5)
    monkeypatch.setattr(bc, "BLOCK_BYTES", 64)
    assert np.allclose(whole, network.score(texts), atol=1e-5)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 2), i % 2) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (5, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(900, 1), (901, None)], "doc_id long, quality int")
    network = bc.train(docs, labels.where("doc_id % 3 <> 1"), "quality")
    found = bc.with_scores(docs, network).where("doc_id % 3 = 1 and doc_id < 900").collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in found)
    assert right / len(found) > 0.95
    assert bc.with_scores(docs, network).where("score between 0 and 1").count() == 602
    blank = bc.train(docs, labels.limit(0), "quality")
    assert {r.score for r in bc.with_scores(docs, blank).collect()} == {0.5}
    assert bc.with_scores(docs.limit(0), blank).count() == 0


def test_repeated_keys_keep_the_sample_bounded(spark, monkeypatch):
    """One key over most documents must not bring them all to the driver."""
    seen = []
    monkeypatch.setattr(bc.ByteNetwork, "fit", lambda self, texts, labels: seen.append(len(texts)))
    docs = spark.range(3000).selectExpr("if(id < 2900, 1, id) as doc_id", "concat('text ', id) as text")
    labels = spark.createDataFrame([(1, 1), (2950, 0)], "doc_id long, quality int")
    bc.train(docs, labels, "quality", sample_rows=50)
    assert seen == [50]
