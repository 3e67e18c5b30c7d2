"""Groups, links and corpus-wide counts of two tokenizers against a plain version."""

import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlens.llm import alignment

TEXTS = [
    "The cat sat on the mat.\nThe dog, however, didn't.",
    "Übergrößen kosten 12,50 €; naïve 日本語 🙂",
    "  two  blanks\tand a tab \n\n and more \r\n",
    "\nstarts and ends with a line end\n",
    "a▁b is not given back",
    "plain <|endoftext|> <s> text </s>",
    "\x01 mark\x01 and\xa0 no-break  blank",
    "the the the the the the",
    "x" * 3000,
    " ",
    "",
    None,
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(files, texts):
    """Per text: tokens of both sides, groups, and the id pairs of all links."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(b): b for b in visible}
    table.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)})
    for text in texts:
        if not text:
            yield [], [], [], []
            continue
        found = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(table[c] for c in token)) for i, token in zip(found.ids, found.tokens)]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            yield [], [], [], []
            continue
        spans = []
        for side in (a, b):
            end, own = 0, []
            for i, token in side:
                own.append((i, end, end := end + len(token)))
            spans.append(own)
        shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        yield spans[0], spans[1], groups, links


def expected(files, rows):
    aligned = list(plain_alignment(files, [text for _, text in rows]))
    counts = Counter(pair for *_, links in aligned for pair in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for (key, _), (a, b, groups, links) in zip(rows, aligned):
        own = [counts[pair] for pair in links]
        n_best = sum(n == best[pair[1]] for n, pair in zip(own, links))
        yield key, len(a), len(b), len(groups), len(links), n_best, sum(own), ";".join(groups)


def test_matches_a_plain_version(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "MERGED_RUNS", 2)  # several rounds of merging
    rows = [*enumerate(TEXTS), (7, TEXTS[0]), (7, TEXTS[0]), (None, TEXTS[1]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as run", "1 as part").repartition(3)
    found = alignment.align_documents(docs, *files, run_bytes=100).collect()
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(map(tuple, found), key=order) == sorted(expected(files, rows), key=order)


def test_nothing_to_align(spark, files):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, alignment.align_documents(docs, *files).collect())) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
    assert alignment.align_documents(docs.limit(0), *files).count() == 0


def test_words_of_long_blanks(files):
    aligner = alignment.load(*files)
    text = "a" + " " * 300_000 + "b"
    codes, _, words = alignment.cut_words(pa.array([text]))
    numbers, *_, good = aligner.align([words[i] for i in codes])
    assert good.all() and numbers["n_groups"].sum() > 0
