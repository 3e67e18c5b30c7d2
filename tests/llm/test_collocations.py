"""Phrase counts and scores against a plain version, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from orderlens.llm import collocations


def made_up(seed=3, documents=300):
    draw = random.Random(seed)
    phrases = ["New York City", "once upon a time", "the old man", "a", "the", "of", "red", "upon a", "time\tof", "é", "of  the"]
    rows = []
    for _ in range(documents):
        text = " ".join(draw.choice(phrases) + draw.choice(["", "", "", ",", ".\n", "!"]) for _ in range(draw.randint(1, 40)))
        rows.append((text, draw.choice(["en", "de", None])))
    return [*rows, (None, "en"), ("", None), ("  ..", "de"), ("only once here", "xx"), *[rows[0]] * 50]


def plain_counts(rows):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts, totals


def plain_collocations(rows, least, top):
    counts, totals = plain_counts(rows)
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    found = {}
    for (lang, words), a in frequent.items():
        inside = any(
            other == lang and len(longer) > len(words) and 100 * n >= 100 * a
            and any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            for (other, longer), n in frequent.items()
        )
        if not inside:
            sides = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    for lang, rows_of in found.items():
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows_of)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), "text string, lang string").selectExpr("*", "'x' as phrase", "1 as n").repartition(4)


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_counts_are_exact_whatever_the_sample_held(docs, sample):
    counts, totals = plain_counts(made_up())
    expected = {(lang, " ".join(words)): n for (lang, words), n in counts.items() if n >= 20}
    expected |= {(lang, ""): n for lang, n in totals.items() if n >= 20}
    found = collocations.frequent_phrases(docs, least=20, sample=sample).collect()
    assert len(found) == len(expected)
    assert {(r.lang, r.phrase): r.n for r in found} == expected


def test_rare_pairs_of_frequent_words_are_not_sent_as_rows(spark, monkeypatch):
    made = []
    monkeypatch.setattr(collocations, "map_batches", lambda *args, f=collocations.map_batches: made.append(f(*args)) or made[-1])
    draw = random.Random(5)
    rows = [(" ".join(f"w{draw.randrange(500)}" for _ in range(100)) + " the end", "en") for _ in range(1000)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    found = {r.phrase for r in collocations.frequent_phrases(docs, least=100).collect()}
    assert found == {"", "the", "end", "the end"} | {f"w{i}" for i in range(500)} & found and len(found) > 400
    assert max(rows.count() for rows in made) < 10_000


def test_scores_match_a_plain_version(docs):
    phrases = collocations.frequent_phrases(docs, least=20)
    for top in (5, 2000):
        found = sorted(map(tuple, collocations.collocations(phrases, top).collect()))
        assert found == sorted(plain_collocations(made_up(), 20, top))


def test_products_may_pass_64_bits(spark):
    big = 3_000_000_000_000
    rows = [("en", "", 7 * big), ("en", "a", 2 * big), ("en", "b", 3 * big), ("en", "a b", big)]
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).first()
    assert found.score == 1000 * big * 7 * big // (2 * big * 3 * big)


def test_no_documents(docs):
    assert collocations.collocations(collocations.frequent_phrases(docs.limit(0))).count() == 0
