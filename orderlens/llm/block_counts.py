"""Corpus-wide counts of very many keys, for each block of documents.

Joining every word or phrase of a corpus with its count moves a row for each of them.
Here, documents are grouped into blocks of some megabytes.  A block sends each of its
distinct keys once, packed in arrays by range of key; each range is summed on its own
and sends the totals back in the same order.  So a frequent key costs one entry a
block, no task holds more than a range of the keys or a block of the texts, and all
data moves through Spark's shuffles.

Keys are unsigned 64-bit hashes.  Ranges have equal widths, so they fill evenly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tasks import ship_package

BLOCK_BYTES = 12_000_000

ASKED = "range int, block int, keys binary, counts binary"
ANSWERED = "block int, range int, found binary"

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(32)


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    a, b, half = _MIX
    found = (first ^ (first >> half)) * a + (second ^ (second >> half)) * b
    found = (found ^ (found >> half)) * a
    return found ^ (found >> half)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    # Cutting the words out of their buffer takes a fraction of the time of to_pylist().
    words = words.cast(pa.large_binary())
    _, ends, text = words.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset : words.offset + len(words) + 1].tolist()
    cut = map(text.to_pybytes().__getitem__, map(slice, ends, ends[1:]))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, cut), np.uint64, len(words))


def blocks_for(docs: DataFrame, text: str) -> int:
    """How many blocks, and as many ranges, suit the size of all texts."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return 1 + size // BLOCK_BYTES


def block_of(key: Column, text: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int")


def pack(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed by planes: sorted keys and small totals share their high bytes."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes))


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def ask(block: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """The rows that a block sends: sorted distinct ``keys`` with a row of ``counts`` each."""
    edges = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
    filled = np.flatnonzero(np.diff(edges))
    parts = [slice(edges[i], edges[i + 1]) for i in filled]
    return pa.table(
        {
            "range": pa.array(filled, pa.int32()),
            "block": pa.array(np.full(len(parts), block), pa.int32()),
            "keys": pa.array([pack(keys[part]) for part in parts], pa.binary()),
            "counts": pa.array([pack(counts[part].astype("<u8")) for part in parts], pa.binary()),
        }
    )


def summed(asked: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The keys of each row of one range, and their totals over all rows of the range."""
    keys = [unpack(x) for x in asked["keys"].to_pylist()]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(x) for x in asked["counts"].to_pylist()]).reshape(len(place), -1)
    totals = np.stack([np.bincount(place, weights=column)[place] for column in counts.T], axis=1)
    return keys, np.split(totals.astype("<u8"), np.cumsum([len(x) for x in keys])[:-1])


def answer(asked: pa.Table, values: list[np.ndarray]) -> pa.Table:
    """One of ``values`` for each row of one range."""
    packed = pa.array([pack(np.ascontiguousarray(x)) for x in values], pa.binary())
    return pa.table({"block": asked["block"], "range": asked["range"], "found": packed})


def totals_of(asked: DataFrame) -> DataFrame:
    """For each row that a block sent, the totals over all blocks in the same order."""
    ship_package(asked.sparkSession)
    return asked.groupBy("range").applyInArrow(lambda rows: answer(rows, summed(rows)[1]), ANSWERED)


def repeated_of(asked: DataFrame) -> DataFrame:
    """For each row that a block sent, its keys with a total of two or more."""

    def repeated(rows: pa.Table) -> pa.Table:
        return answer(rows, [k[t[:, 0] > 1] for k, t in zip(*summed(rows), strict=True)])

    ship_package(asked.sparkSession)
    return asked.groupBy("range").applyInArrow(repeated, ANSWERED)


def read_answers(answered: pa.Table, columns: int = 1) -> np.ndarray:
    """All answers to one block, in the order of its sorted distinct keys."""
    rows = answered.sort_by("range")["found"].to_pylist()
    return np.concatenate([np.zeros(0, np.uint64), *map(unpack, rows)]).reshape(-1, columns)
