"""Ids of cut long texts against the uncut library call, and exact round trips."""

import os

import pytest

from orderlens.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


TEXTS = [
    "",
    " ",
    "It's 12 o'clock,\r\n\r\n  isn't it?  \n",
    "a" * 500,
    " " * 700 + "x  y",
    "abc123 " * 200 + "\n" * 300,
    "Straße\xa0\x85 naïve 日本語 🙂 \x1c\x1f" * 30,
]


@pytest.mark.parametrize("text", TEXTS)
def test_cut_texts_have_the_ids_of_whole_texts(ranks, text, monkeypatch):
    import re

    monkeypatch.setattr(byte_bpe, "_LONG_BLANKS", re.compile(f"[{byte_bpe._BLANK}]{{20,}}"))
    bpe = byte_bpe.load(ranks)
    whole = bpe._split.encode_ordinary(text)
    for size in (1, 7, 50):
        parts = list(byte_bpe.segments(text, size))
        assert "".join(part for part, _ in parts) == text
        ids = [i for part, one in parts for i in (bpe._whole if one else bpe._split).encode_ordinary(part)]
        assert ids == whole


def test_a_very_long_blank_is_encoded(ranks):
    text = "a" + " " * 1_200_000 + "b"
    bpe = byte_bpe.load(ranks)
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_round_trip(spark, ranks):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(90, None), (91, "twice"), (91, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as token_ids", "1 as decoded")
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in found) == sorted((i, (t or "").encode()) for i, t in rows)
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0
