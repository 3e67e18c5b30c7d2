"""The stages of the corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline


def sentence(rng, words):
    return " ".join(rng.choices([f"{a}{b}n" for a in ("ba", "le", "mi", "to", "su") for b in "aeiou"], k=words)).capitalize() + "."


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    shared = sentence(rng, 60)
    texts = {i: "\n".join(sentence(rng, 9) for _ in range(6)) for i in range(60)}
    texts |= {100: texts[3], 101: texts[4] + "\n", 102: texts[5] + "\n" + shared, 103: sentence(rng, 50) + "\n" + shared}
    bad = {200 + i: " ".join(w + rng.choice(["$$$", "***", "%%%"]) for w in sentence(rng, 40).split()) for i in range(20)}
    rows = [(i, t, "en", None, len(t)) for i, t in (texts | bad).items()] + [(300, None, None, None, None), (301, "", "en", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, int(i < 200)) for i in texts | bad]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path)).cache()
        assert after.columns == docs.columns and stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
        docs = after
        ids.append({r.doc_id: r for r in docs.collect()})
    assert set(ids[0]) == set(texts) and set(ids[1]) == set(texts)
    assert 100 not in ids[2] and 101 not in ids[2] and set(range(60)) <= set(ids[2])
    assert shared in ids[2][103].text and shared not in ids[3][103].text
    assert ids[3][103].n_chars == len(ids[3][103].text) < len(texts[103])
    assert ids[3][7] == ids[2][7]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(ids[3])


def test_near_duplicates_go_by_row(spark, tmp_path):
    """Repeated and null ids: every text stays once, with the least id that it has."""
    rng = random.Random(4)
    a, b, c, d = (sentence(rng, 40) for _ in range(4))
    rows = [(None, a), (9, b), (7, b), (7, a), (3, a), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 3), (b, 7), (c, None), (d, None)])
