"""How the tokens of two tokenizers correspond, over a whole corpus.

``align_documents`` encodes each text with a byte-level BPE (A) and a sentencepiece
model (B), cuts both at the byte offsets where tokens of either end together, and links
every A token with every B token that shares a byte with it.  A pair of ids counts as
often as it is linked in the whole corpus, which tells the usual partners of an id from
chance ones.

Counting is external.  Texts are worked off in runs of some megabytes.  A run sorts its
records (pair, document, links) by B id, cuts them into a fixed number of parts by that
id, and stores them compressed.  Heaps merge the sorted runs, a bounded number at a time
and in as many rounds as it takes, into the count of each pair.  As all pairs of a B id
stand together, its highest count is known on the way.  The counts then go past the
stored runs, and what each document gains by them streams back to it.  So a pair that
occurs everywhere costs one entry a run, and no task holds more than a fixed number of runs.

Texts are encoded by words.  Both tokenizers cut before a blank that follows a visible
character, so each distinct word of a run is encoded and aligned once.  Texts with other
white space than single blanks and line ends are encoded as one word.

Null and empty texts, and texts that a tokenizer does not give back byte by byte, have no
tokens: their numbers are 0 and their groups are empty.  Repeated rows and ids are kept
apart; columns other than the key and the text are left out.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderlens.llm.block_counts import pack, unpack
from orderlens.llm.tasks import map_batches, ship_package
from orderlens.llm.words import slices
from orderlens.operators.lineage import cut_lineage

RUN_BYTES = 4_000_000
#: Parts that a run's records are cut into, and runs that one task merges.
PARTS = 32
MERGED_RUNS = 64

#: Bits of a pair's key below the B id and below the part.
_SIDE, _PART = np.uint64(24), np.uint64(48)
_NOTHING = pa.scalar("", pa.large_string())
_NAMES = ("n_a", "n_b", "n_groups", "n_links")
#: White space beside single blanks and line ends, and the mark that cuts words.
_UNUSUAL = (
    r"[\x{1}\x{9}\x{b}-\x{d}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    r"|[ \n][ \n]|^[ \n]|[ \n]$"
)


def _byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible ones for themselves."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, piece: int) -> bytes:
    text = model.id_to_piece(piece)
    return bytes([int(text[3:5], 16)]) if model.is_byte(piece) else text.replace("▁", " ").encode()


def _ramp(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``sizes[i]`` of them, for each i."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each start to the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


class Aligner:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps every core busy by itself
        self._a = Tokenizer.from_file(byte_path)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        byte = _byte_of_character()
        vocabulary = sorted(self._a.get_vocab().items(), key=itemgetter(1))
        if missing := byte.keys() - {token for token, _ in vocabulary}:
            raise ValueError(f"not a byte-level vocabulary, {len(missing)} bytes have no token: {byte_path}")
        # One character a byte; so every text comes back whole.
        self._b_bytes = [_piece_bytes(self._b, i) for i in range(self._b.get_piece_size())]
        self._lengths = np.array([len(token) for token, _ in vocabulary]), np.array([len(x) for x in self._b_bytes])

    def encode(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Both sides' ids of all words, their number for each word, and which words both give back.

        A word starts with the white space before it.  Words that are not given back get no ids.
        """
        a = self._a.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0]
        # The model puts a blank before each text: it stands for the word's own, or goes again.
        b = self._b.encode([x[1:] if x[0] == " " else x for x in words], num_threads=1)
        b = [ids if x[0] == " " else ids[1:] for x, ids in zip(words, b, strict=True)]
        texts = [word.encode() for word in words]
        ends = np.cumsum([len(x) for x in texts])
        a = np.array(a.ids, np.int64)
        cuts = np.searchsorted(np.cumsum(self._lengths[0][a]), ends, "right")
        flat, sizes = [a, np.array([*chain.from_iterable(b)], np.int64)], [np.diff(cuts, prepend=0), np.array([*map(len, b)], np.int64)]
        good = np.ones(len(words), bool)
        if b"".join(map(self._b_bytes.__getitem__, chain.from_iterable(b))) != b"".join(texts):
            good = np.array([b"".join(map(self._b_bytes.__getitem__, ids)) == x for ids, x in zip(b, texts, strict=True)])
        flat = [ids[np.repeat(good, n)] for ids, n in zip(flat, sizes, strict=True)]
        return flat, [n * good for n in sizes], good

    def align(self, words: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray, pa.Array, np.ndarray]:
        """For each word its numbers, its groups as text, and whether it is good; and the pairs of all links in order."""
        flat, sizes, good = self.encode(words)
        lengths = [known[found] for known, found in zip(self._lengths, flat, strict=True)]
        ends = [np.cumsum(x) for x in lengths]  # a word has as many bytes on both sides
        shared = np.intersect1d(*ends, assume_unique=True)
        first = np.searchsorted(ends[1], ends[0] - lengths[0], "right")
        linked = np.searchsorted(ends[1] - lengths[1], ends[0], "left") - first
        a, b = np.repeat(flat[0], linked).astype(np.uint64), flat[1][_ramp(first, linked)].astype(np.uint64)
        pairs = b % np.uint64(PARTS) << _PART | b << _SIDE | a

        starts = [np.concatenate([[0], np.cumsum(n)]) for n in sizes]
        grouped = [np.isin(x, shared, assume_unique=True) for x in ends]
        numbers = dict(zip(_NAMES, (*sizes, _sums(grouped[0], starts[0]), _sums(linked, starts[0])), strict=True))
        return numbers, pairs, self._groups(flat, ends, grouped, sizes), good

    @staticmethod
    def _groups(flat, ends, grouped, sizes) -> pa.Array:
        """``a1,a2|b1;`` for each group, joined for each word."""
        shared = ends[0][grouped[0]]
        order = np.argsort(np.concatenate([2 * np.searchsorted(shared, e) + side for side, e in enumerate(ends)]), kind="stable")
        marks = np.concatenate([np.where(grouped[0], 1, 0), np.where(grouped[1], 2, 0)])[order]
        numbers = pa.array(np.concatenate(flat)[order]).cast(pa.large_string())
        parts = pc.binary_join_element_wise(numbers, pa.array([",", "|", ";"], pa.large_string()).take(pa.array(marks)), _NOTHING)
        return _joined(parts, np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])]))


def _joined(texts: pa.Array, starts: np.ndarray) -> pa.Array:
    """The texts from each start to the next as one text."""
    if not len(texts):
        return pa.array([""] * (len(starts) - 1), pa.large_string())
    _, offsets, data = texts.buffers()
    cut = np.frombuffer(offsets, np.int64)[texts.offset :][starts]
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(cut), data)


@lru_cache(maxsize=1)
def load(byte_path: str, piece_path: str) -> Aligner:
    """One pair of tokenizers for each Python worker."""
    return Aligner(byte_path, piece_path)


def cut_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each text's words as numbers into a list of distinct words, and where each text starts.

    Every text gets a blank in front; a null or empty one has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x01 "), "\n", "\x01\n")
    marked = pc.if_else(pc.match_substring_regex(texts, _UNUSUAL), pc.replace_substring(texts, "\x01", "\x02"), marked)
    unusual = pc.match_substring(texts, "\x01")
    found = pc.split_pattern(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), marked, _NOTHING), "\x01")
    flat, starts = found.flatten(), found.offsets.to_numpy().astype(np.int64)
    coded = flat.dictionary_encode()
    codes, words = coded.indices.to_numpy().copy(), coded.dictionary.to_pylist()
    for i in np.flatnonzero(unusual.to_numpy(zero_copy_only=False)):  # the mark itself stands in the text
        codes[starts[i]] = len(words)
        words.append(f" {texts[i].as_py()}")
    filled = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    return codes[np.repeat(filled, np.diff(starts))], np.concatenate([[0], np.cumsum(np.diff(starts) * filled)]), words


def _stored(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _restored(stored: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(stored.as_buffer()).read_all()


_RUNS = "run long, part int, keys binary, links binary, sizes binary, docs binary, amounts binary, words binary"


def _run_rows(run: int, keys: pa.Array, texts: pa.Array, aligner: Aligner) -> pa.Table:
    """A run's documents (part -1) and its records, sorted and cut into parts."""
    codes, starts, words = cut_words(texts)
    numbers, pairs, groups, good = aligner.align(words)
    whole = _sums(~good[codes], starts) == 0
    kept = np.repeat(whole, np.diff(starts))
    codes, starts = codes[kept], np.concatenate([[0], np.cumsum(np.diff(starts) * whole)])
    docs = {"key": keys} | {name: pa.array(_sums(n[codes], starts)) for name, n in numbers.items()}
    docs["words"] = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(codes))

    linked = numbers["n_links"]
    place = _ramp((np.cumsum(linked) - linked)[codes], linked[codes])
    distinct, pair = np.unique(pairs, return_inverse=True)
    owner = np.repeat(np.repeat(np.arange(len(whole)), np.diff(starts)), linked[codes])
    records, amounts = np.unique(pair[place] * len(whole) + owner, return_counts=True)
    sizes = np.bincount(records // len(whole), minlength=len(distinct))
    used = sizes > 0  # words of rejected texts leave pairs without a record
    distinct, sizes = distinct[used], sizes[used]
    firsts = np.cumsum(sizes) - sizes
    links = np.add.reduceat(amounts, firsts) if len(firsts) else amounts
    edges = np.searchsorted(distinct >> _PART, np.arange(PARTS + 1, dtype=np.uint64))
    rows = [(run, -1, None, None, None, _stored(pa.table(docs)), None, _stored(pa.table({"groups": groups})))]
    for part in np.flatnonzero(np.diff(edges)):
        at = slice(edges[part], edges[part + 1])
        own = slice(firsts[at.start], firsts[at.stop - 1] + sizes[at.stop - 1])
        columns = distinct[at], links[at], sizes[at], records[own] % len(whole), amounts[own]
        rows.append((run, int(part), *(pack(x.astype("<u8")) for x in columns), None))
    names = [field.split()[0] for field in _RUNS.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.binary()] * 6]
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _sides(keys: np.ndarray, links: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The sorted pairs of one B id after another."""
    side = keys >> _SIDE
    for i, j in pairwise([0, *(np.flatnonzero(np.diff(side)) + 1), len(side)]):
        yield int(side[i]), keys[i:j], links[i:j]


def merge_runs(runs: pa.Table) -> pa.Table:
    """One sorted run with the summed links of each pair of several."""
    heads = [_sides(unpack(k), unpack(n)) for k, n in zip(runs["keys"].to_pylist(), runs["links"].to_pylist(), strict=True)]
    keys, links = [], []
    for _, same in groupby(heapq.merge(*heads, key=itemgetter(0)), itemgetter(0)):
        _, own, counts = zip(*same, strict=True)
        distinct, place = np.unique(np.concatenate(own), return_inverse=True)
        total = np.zeros(len(distinct), np.uint64)
        np.add.at(total, place, np.concatenate(counts))
        keys.append(distinct)
        links.append(total)
    return pa.table(
        {
            "run": runs["bucket"][:1],
            "part": runs["part"][:1],
            "keys": pa.array([pack(np.concatenate(keys))], pa.binary()),
            "links": pa.array([pack(np.concatenate(links))], pa.binary()),
        }
    )


def _gains(runs: pa.Table, merged: pa.Table) -> pa.Table:
    """For each run, what the corpus-wide counts of one part add to its documents."""
    keys, totals = unpack(merged["keys"][0].as_py()), unpack(merged["links"][0].as_py())
    firsts = np.flatnonzero(np.diff(keys >> _SIDE, prepend=~np.uint64(0)))
    best = totals == np.repeat(np.maximum.reduceat(totals, firsts), np.diff([*firsts, len(keys)]))
    found = []
    for row in runs.select(["run", "keys", "sizes", "docs", "amounts"]).to_pylist():
        own, sizes, docs, amounts = (unpack(row[name]) for name in ("keys", "sizes", "docs", "amounts"))
        place = np.repeat(np.searchsorted(keys, own), sizes.astype(np.int64))
        gains = np.zeros((2, int(docs.max()) + 1), np.uint64)
        np.add.at(gains[0], docs, amounts * best[place])
        np.add.at(gains[1], docs, amounts * totals[place])
        found.append({"run": row["run"], "n_best": pack(gains[0]), "count_sum": pack(gains[1])})
    return pa.Table.from_pylist(found, pa.schema([("run", pa.int64()), ("n_best", pa.binary()), ("count_sum", pa.binary())]))


def align_documents(
    docs: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text", run_bytes: int = RUN_BYTES
) -> DataFrame:
    """Every document's tokens, groups and links, weighed by corpus-wide counts of pairs.

    Returns ``key``; the numbers ``n_a`` and ``n_b`` of tokens, ``n_groups`` and ``n_links``;
    ``n_best``, links whose pair is the most frequent of its B id (ties included);
    ``count_sum``, the counts of the pairs of all links; and ``groups``, ids as text like
    ``a1,a2|b1;a3|b2,b3``.  Both files must be readable on the executors.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, run = load(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in slices(whole, 1, run_bytes)):
            yield from _run_rows(run, batch.column(0), batch.column(1), aligner).to_batches()
            run += 1

    def finish(own: pa.Table, gained: pa.Table) -> pa.Table:
        found, words = _restored(own["docs"][0]), _restored(own["words"][0])["groups"].combine_chunks()
        codes = found["words"].combine_chunks()
        groups = _joined(words.take(codes.flatten()), codes.offsets.to_numpy())
        sums = np.zeros((2, len(found)), np.uint64)
        for name, total in zip(("n_best", "count_sum"), sums, strict=True):
            for gain in map(unpack, gained[name].to_pylist()):
                total[: len(gain)] += gain
        columns = [*found.drop(["words"]).columns, *map(pa.array, sums.astype(np.int64)), pc.utf8_rtrim(groups, ";").cast(pa.string())]
        return pa.table(columns, names=schema.names)

    texts = docs.select(key, text)
    schema = T.StructType([texts.schema[0]])
    for name in (*_NAMES, "n_best", "count_sum"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("groups", T.StringType())

    stored = cut_lineage(map_batches(texts, encode, _RUNS))
    own, records = stored.where("part < 0"), stored.where("part >= 0")
    runs = own.count()
    buckets = 1 + runs // MERGED_RUNS
    ship_package(docs.sparkSession)
    merged = records.select("run", "part", "keys", "links")
    while True:
        runs = -(-runs // MERGED_RUNS) or 1
        dealt = merged.withColumn("bucket", F.pmod(F.xxhash64("run"), F.lit(runs)))
        merged = dealt.groupBy("part", "bucket").applyInArrow(merge_runs, "run long, part int, keys binary, links binary")
        if runs == 1:
            break
    everywhere = cut_lineage(merged).withColumn("bucket", F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, buckets - 1)))))
    dealt = records.withColumn("bucket", F.pmod(F.xxhash64("run"), F.lit(buckets)))
    gained = (
        dealt.groupBy("part", "bucket")
        .cogroup(everywhere.groupBy("part", "bucket"))
        .applyInArrow(_gains, "run long, n_best binary, count_sum binary")
    )
    return own.groupBy("run").cogroup(gained.groupBy("run")).applyInArrow(finish, schema)
