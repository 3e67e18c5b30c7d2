"""Tokenised pieces against the tokenizer itself, and laws of the packing."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [
    "",
    "\x85x\x1cy ",
    " It's  <b>Don't!!</b>\n≮ ≮ 2nd x² rock'n'roll... ",
    "İSTANBUL ΣΑΣ Σ. naïve, <|endoftext|> 日本語。",
    "word " * 60,
]


def test_ids_are_those_of_the_tokenizer(path):
    words = packing.WordTokenizer(path, cache_words=3)
    for _ in range(2):
        ids = words.encode(pa.array([None, *TEXTS]))
        direct = words._tokenizer.encode_batch(TEXTS, add_special_tokens=False)
        assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [[], *(x.ids for x in direct)]


def test_pieces_cover_documents_and_sequences_have_no_gaps(spark, path):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)] + [(90, None, 1), (4, TEXTS[4], 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    pieces = packing.tokenize_pieces(docs, path, sequence_tokens=16)
    packed = packing.pack(pieces, sequence_tokens=16).collect()
    sequences = {}
    for r in packed:
        assert r.length == len(r.token_ids) // 4 <= 16 and r.start == 16 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 16
    assert [r.length for r in packed if r.doc_id == 90] == [1]
    assert packing.pack(packing.tokenize_pieces(docs.limit(0), path)).count() == 0


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_best_fit_against_a_plain_search(limit):
    """The fullest open sequence that fits wins; beyond the limit the fullest closes."""
    rng = random.Random(5)
    fast, open_now, new = packing.OpenSequences(50, limit), {}, 0
    for _ in range(3000):
        length = rng.choice([1, 2, 7, 20, 33, 50])
        sequence, offset = fast.place(length)
        best = min((free for free in open_now.values() if free >= length), default=None)
        assert offset == (50 - best if best else 0)
        if best is None:
            assert sequence == new
            new += 1
            open_now[sequence] = 50
        open_now[sequence] -= length
        if not open_now[sequence]:
            del open_now[sequence]
        elif len(open_now) > limit:
            least = min(open_now.values())
            closed = next(k for k in ([sequence] if open_now[sequence] == least else []) or [k for k in fast_closed(fast, open_now)])
            del open_now[closed]


def fast_closed(fast, open_now):
    held = {s for stack in fast._by_free for s in stack}
    return [s for s in open_now if s not in held]
