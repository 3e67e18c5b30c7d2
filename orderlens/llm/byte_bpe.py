"""Byte-level BPE encoding and decoding of whole documents.

``encode_documents`` turns texts into token ids with the tiktoken library and a
local rank file; ``decode_documents`` turns ids back into the exact bytes.

The splitter behind the library overflows its stack on very long runs of white
space, and one call over a huge text holds all of its matches at once.  Long
texts are therefore cut first, only where the split pattern always ends a match,
so the ids are those of the uncut text.  Batches are worked off in parts of bounded
size, as the ids of a whole batch of long texts take far more memory than the texts.

Null texts count as empty and give no ids.  Repeated rows are encoded
separately; columns other than the key and the text are left out.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.tasks import map_batches
from orderlens.llm.words import slices

#: How the rank files split a text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Texts beyond this many characters are cut into segments of about this length.
SEGMENT_CHARS = 100_000
LONG_BLANK = 10_000

_BLANK = "\t-\r \x85\xa0  -     　"
_LONG_BLANKS = re.compile(f"[{_BLANK}]{{{LONG_BLANK},}}")
# No match goes on from a visible character to white space, or from a letter to a digit.
_SAFE_END = re.compile(rf"[^{_BLANK}](?=[\t\n\r ])|[A-Za-z](?=[0-9])")


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut ``text`` where matches always end; the flag marks a segment that is one match.

    A long blank before a visible character is one match but for its last
    character, which the pattern gives to what follows.
    """
    if len(text) <= size:
        yield text, False
        return
    start = 0
    for blank in _LONG_BLANKS.finditer(text):
        yield from _visible_segments(text, start, blank.start(), size)
        start = blank.end() - (blank.end() < len(text))
        yield text[blank.start() : start], True
    yield from _visible_segments(text, start, len(text), size)


def _visible_segments(text: str, start: int, end: int, size: int) -> Iterator[tuple[str, bool]]:
    while start < end:
        found = _SAFE_END.search(text, min(start + size, end), end)
        cut = found.end() if found else end
        yield text[start:cut], False
        start = cut


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._whole = tiktoken.Encoding(
            "ranks-unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for segment, one_match in segments(text):
            ids += (self._whole if one_match else self._split).encode_ordinary(segment)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self._split.decode_bytes(ids)


@lru_cache(maxsize=4)
def load(ranks_path: str) -> ByteBpe:
    """One encoder for each rank file and Python worker."""
    return ByteBpe(ranks_path)


def encode_documents(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``token_ids`` (array of int) of every document.

    ``ranks_path`` must be readable on the executors, as installed libraries are.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ids = [np.array(bpe.encode(x.as_py()), np.int32) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=[key, "token_ids"]
            )

    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([texts.schema[0], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return map_batches(texts, encode, schema)


def decode_documents(
    encoded: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "token_ids"
) -> DataFrame:
    """``key``, ``token_ids`` and ``decoded`` (binary) of every row; null ids decode to no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            texts = [bpe.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[key, "token_ids", "decoded"]
            )

    rows = encoded.select(key, F.col(ids).alias("token_ids"))
    return map_batches(rows, decode, T.StructType([*rows.schema, T.StructField("decoded", T.BinaryType())]))
