"""Packing of tokenised documents into sequences of a fixed length.

``tokenize_pieces`` tokenises documents, ends each with a separator id and cuts
only those that are longer than a sequence.  ``pack`` then places the pieces by
bounded-space online best fit: a fixed number of sequences is open at a time,
found through a bitset keyed by their free space.  A piece goes to the fullest
open sequence that it fits; if there is none, a new one opens, and beyond the
limit the fullest closes.

Pieces are packed within partitions, the longest first, so that short ones fill
what is left; ties go by key, so a task that runs again gives the same places.
Adaptive execution sizes the partitions; each leaves at most its last open
sequences partly empty.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderlens.llm.tasks import map_batches
from orderlens.llm.words import slices, word_codes

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
OPEN_SEQUENCES = 1 << 18

#: ASCII marks that can end a word; the apostrophe is left out, as it can start a suffix.
_MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _letters_end(word: bytes) -> int:
    """Where the closing marks start, if only letters stand before them; else the word's end."""
    stem = word.rstrip(_MARKS)
    return len(stem) if stem.decode().isalpha() else len(word)


class WordTokenizer:
    """Ids of whole texts from a tokenizer that lower-cases and drops white space.

    There, white space always separates tokens, and so does the change from letters
    to closing marks.  Texts are therefore encoded by parts, each new part once.
    The cache starts anew when it holds ``cache_words`` words, and with each task.
    """

    def __init__(self, path: str, cache_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps every core busy by itself
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._model = self._tokenizer.model
        self._limit = cache_words
        self.forget()

    def forget(self) -> None:
        """Empty the cache."""
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text."""
        codes, starts, distinct = word_codes(texts)
        distinct = distinct.cast(pa.large_binary()).to_pylist()
        if len(self._words) > self._limit:
            self.forget()
        self._learn([word for word in distinct if word not in self._words])
        table = pa.array([self._words[word] for word in distinct], pa.large_binary())
        ids = table.take(pa.array(codes))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[starts]
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[i:j]) for i, j in zip(ends, ends[1:])]

    def _learn(self, words: list[bytes]) -> None:
        known, others = self._parts, []
        for word in words:
            stem = word.rstrip(_MARKS)
            if not stem.isalpha() or (marks := word[len(stem) :]) not in known:
                others.append(word)
                continue
            if (part := stem.lower()) not in known:  # the model takes plain letters as they are
                known[part] = packed_ids([x.id for x in self._model.tokenize(part.decode())])
            self._words[word] = known[part] + known[marks]
        if others:
            ends = [_letters_end(word) for word in others]
            parts = {word[:n] for word, n in zip(others, ends, strict=True)}
            parts.update(word[n:] for word, n in zip(others, ends, strict=True))
            new = list(parts.difference(known))
            found = self._tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)
            known.update((x, packed_ids(y.ids)) for x, y in zip(new, found, strict=True))
            for word, n in zip(others, ends, strict=True):
                self._words[word] = known[word[:n]] + known[word[n:]]


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python worker."""
    return WordTokenizer(path)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Documents as pieces of at most ``sequence_tokens`` ids, the separator included.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``token_ids`` (binary, little-endian unsigned 32-bit ids).
    A null or empty text is a piece that holds only the separator.
    """
    end = packed_ids([separator_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_path)
        for batch in (part for whole in batches for part in slices(whole, 1, 16_000_000)):
            rows, starts, pieces = [], [], []
            for row, ids in enumerate(tokenizer.encode(batch.column(1))):
                ids += end
                for start in range(0, len(ids), 4 * sequence_tokens):
                    rows.append(row)
                    starts.append(start // 4)
                    pieces.append(ids[start : start + 4 * sequence_tokens])
            start = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array((start // sequence_tokens).astype(np.int32)),
                    pa.array(start),
                    pa.array([len(x) // 4 for x in pieces], pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                names=[key, "piece", "start", "length", "token_ids"],
            )
        tokenizer.forget()

    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = (
        T.StructType([texts.schema[0]])
        .add("piece", T.IntegerType())
        .add("start", T.LongType())
        .add("length", T.LongType())
        .add("token_ids", T.BinaryType())
    )
    return map_batches(texts, cut, schema)


class OpenSequences:
    """Online best fit over at most ``limit`` open sequences.

    Bit ``f`` of the bitset is set while a sequence with ``f`` free tokens is open.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bits = self._count = self._next = 0
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the next ``length`` tokens, and their offset in it."""
        if fitting := self._bits >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self._capacity, self._next
            self._next += 1
        if left := free - length:
            if self._count == self._limit:
                fullest = (self._bits & -self._bits).bit_length() - 1
                if fullest >= left:  # the sequence at hand is the fullest
                    return sequence, self._capacity - free
                self._take(fullest)
            self._by_free[left].append(sequence)
            self._bits |= 1 << left
            self._count += 1
        return sequence, self._capacity - free

    def _take(self, free: int) -> int:
        held = self._by_free[free]
        sequence = held.pop()
        if not held:
            self._bits &= ~(1 << free)
        self._count -= 1
        return sequence


def pack(
    pieces: DataFrame,
    key: tuple[str, ...] = ("doc_id", "piece"),
    length: str = "length",
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; columns of these names are replaced.

    Every piece must have a length from 1 to ``sequence_tokens``.  ``key`` names the
    columns that spread and order the pieces; equal rows are packed separately.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_now = OpenSequences(sequence_tokens, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [open_now.place(n) for n in batch.column(length).to_pylist()]
            places = np.array(places, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    rows = pieces.drop("sequence_id", "offset")
    dealt = rows.repartition(*key).sortWithinPartitions(F.desc(length), *key)
    schema = T.StructType([*rows.schema]).add("sequence_id", T.LongType()).add("offset", T.LongType())
    return map_batches(dealt, place, schema)
