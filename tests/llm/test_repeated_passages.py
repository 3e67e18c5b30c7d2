"""Removal of repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import block_counts, repeated_passages as rp


def plain(texts, window):
    words = {i: (t or "").encode().split() for i, t in texts}
    times = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    result = {}
    for key, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if times[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        result[key] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    return result


def made_up(rng):
    """Texts of few and of many different words that share passages just under, at and over the window."""
    passages = [[f"p{i}x{j}" for j in range(rng.choice([19, 20, 21, 60]))] for i in range(8)]
    passages += [["a"] * 25, ["a", "b"] * 15, ["a", "a", "b"] * 9]
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages)
            words += rng.choices(["a", "b", "c", "dd"] if rng.random() < 0.5 else [f"w{i}" for i in range(5000)], k=rng.randint(0, 30))
        texts.append(" ".join(words) + rng.choice(["", "\n", " \t"]))
    return texts


@pytest.mark.parametrize("block_bytes", [3000, 10**9])
def test_against_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(block_counts, "BLOCK_BYTES", block_bytes)
    texts = [None, "", " \n", "short", *made_up(random.Random(11))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = rp.remove_repeats(docs, window=20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == plain(list(enumerate(texts)), 20)
    assert {r.doc_id: r.text for r in found} == dict(enumerate(texts))
    assert rp.remove_repeats(docs.limit(0)).count() == 0


def test_a_task_works_on_a_part_of_its_block_at_a_time(spark, monkeypatch):
    whole = rp.word_codes

    def bounded(texts):
        assert len(texts) == 1 or texts.nbytes < 5000
        return whole(texts)

    monkeypatch.setattr(rp, "PART_BYTES", 2000, raising=False)
    monkeypatch.setattr(rp, "word_codes", bounded)
    texts = list(enumerate(made_up(random.Random(12))))
    found = rp.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), window=20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == plain(texts, 20)


def test_equal_passages_get_equal_names_inside_their_edges():
    rng = np.random.default_rng(1)
    for _ in range(300):
        alphabet = rng.integers(0, 2**63, rng.choice([2, 4, 50])).astype(np.uint64)
        shared = rng.choice(alphabet, 30)
        seen = []
        for _ in range(2):
            before, after = (rng.choice(alphabet, rng.integers(0, 20)) for _ in range(2))
            words = np.concatenate([before, shared, after])
            found, at = rp.names(words, np.array([0, len(words)]))
            ends = np.append(at[1:], len(words)) - len(before)
            inside = (at - len(before) >= rp.margin()) & (ends <= 30 - rp.margin())
            seen.append(list(zip((at - len(before))[inside], found[inside])))
        assert seen[0] == seen[1]
