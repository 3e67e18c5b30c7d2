"""Signals against a plain count, and the weighing of votes."""

import random
import re
from collections import Counter

from orderlens.llm import quality_rules as qr


def plain_signals(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_exclamations": (text or "").count("!"),
    }


def test_signals_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b c d", "a a a a a a a", "x\xa0y\x1cz é日本 🙂!\n\nx", "# *\n#  *\n# *"]
    texts += ["".join(rng.choices("ab|!\n\t  ", k=rng.randint(1, 400))) for _ in range(60)]
    texts.append(" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "signals int, text string").selectExpr("signals as id", "text", "0 as signals")
    for r in qr.with_signals(docs).collect():
        plain = plain_signals(texts[r.id])
        assert {k: r.signals[k] for k in plain} == plain


def test_votes_find_the_hidden_classes():
    """Rules that see different faults of a tenth of the rows each, one of them often abstaining."""
    rng = random.Random(7)
    rows = []
    for _ in range(4000):
        fault = rng.choice([None] * 7 + [0, 1, 2])
        votes = ["-" if i == fault or rng.random() < 0.001 else "+" for i in range(4)]
        votes[3] = "0" if rng.random() < 0.8 else votes[3]
        rows.append(("".join(votes), fault is None))
    model = qr.fit_votes(Counter(v for v, _ in rows))
    right = sum((model.probability(v) >= 0.5) == good for v, good in rows)
    assert right / len(rows) > 0.99
    assert qr.fit_votes({}).good == 0.5


def test_clean_documents_stay(spark):
    prose = "The garden was quiet in the morning. A cat slept near the old door, and nobody came by.\nLater it rained a little."
    bad = "Buy*** now$$$ cheap%%% meds&&& here### today$$$ only*** for%%% you&&& and*** all$$$ friends%%%."
    rows = [(i, prose + f" Day {i}.") for i in range(40)] + [(100 + i, bad + f" {i}") for i in range(5)] + [(200, None), (201, "x " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = qr.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(40))
    assert qr.good_documents(docs.limit(0)).count() == 0
