"""Frequent phrases of a corpus and how strongly their words belong together.

``frequent_phrases`` mines by Toivonen's method.  Single words are counted over all texts.
A sample proposes longer phrases that look frequent, with a threshold low enough to miss
few.  Not proposed, although all shorter phrases in them are, is the negative border, mostly
rare pairs of frequent words.  A full pass sums it up by 32 bits of each phrase's hash; a sum
is never less than the number of any one phrase in it.  The last pass counts, exactly, what
is proposed, what of the border has a sum that is high enough, and all longer phrases that
these could be part of.  Every frequent phrase is therefore counted over all texts, whatever
the sample held, and the many rare ones cost about two bytes each on their way.

What is proposed goes to the tasks as a bit for the hash of each phrase, in a table of
fixed size, and so do the high sums.  Two phrases on one bit only cause phrases to be counted in vain.

``collocations`` scores the frequent phrases and leaves out those that only occur inside
longer ones.

Texts are lower-cased (A to Z) and cut at punctuation and line ends; phrases do not cross
such cuts.  Null texts count as empty and a null language as ``und``.  Repeated rows count
each time.  Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import block_counts
from orderlens.llm.block_counts import mix, word_hashes
from orderlens.llm.tasks import map_batches
from orderlens.llm.words import slices
from orderlens.operators.lineage import cut_lineage

LEAST_COUNT = 100
LONGEST = 5
#: Share of the documents in the sample, and of the threshold that is asked of it.
SAMPLE, EASED = 0.1, 0.4
#: Bits in the table of proposed phrases: 8 MB.
BITS = 1 << 26
#: Spark's built-in functions build such tables in parts of this many bits.
_PART_BITS = 1 << 15
#: Of a hash in the negative border, the upper half is summed up, and its first bits are the place in a table.
_HALF, _BORDER_SHIFT = np.uint64(32), np.uint64(64 - (BITS.bit_length() - 1))

_CUTS = r"[.,;:!?\n-\r]"
_NOTHING, _BLANK, _LINE = (pa.scalar(x, pa.large_string()) for x in ("", " ", "\n"))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words as numbers into the distinct words, the words left in the piece from each on, and the distinct words."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    cut = pc.replace_substring_regex(pc.replace_substring(texts, "\t", " "), _CUTS, " \n ")
    flat = pc.split_pattern(pc.binary_join_element_wise(cut, pa.scalar(" \n", pa.large_string()), _NOTHING), " ").flatten()
    coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    ends = np.flatnonzero(codes == pc.index(distinct, "\n").as_py())
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(codes))
    return codes[left > 0], left[left > 0], distinct


def _hashes_of(phrases: pa.Array) -> np.ndarray:
    """A hash of each phrase, made of the hashes of its words as ``count_phrases`` makes it."""
    split = pc.split_pattern(phrases.cast(pa.large_string()), " ")
    words = split.flatten().dictionary_encode()
    single = word_hashes(words.dictionary)[words.indices.to_numpy()]
    start, left = split.offsets.to_numpy()[:-1], np.diff(split.offsets.to_numpy())
    hashes = single[start]
    for i in range(1, left.max(initial=1)):
        longer = left > i
        hashes[longer] = mix(hashes[longer], single[start[longer] + i])
    return hashes


def _table(found: DataFrame) -> np.ndarray:
    """A table with each ``bit`` of ``found`` set; its size is fixed, so that it can pass the driver."""
    # Spark numbers bits from 1.
    bit = F.col("bit") + 1
    parts = found.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        start = (part - 1) * _PART_BITS // 8
        table[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _places(counted: DataFrame) -> np.ndarray:
    """A table with the bits of all phrases."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (_hashes_of(batch.column(0)) & np.uint64(BITS - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bits)], names=["bit"])

    return _table(map_batches(counted.where(F.col("phrase") != "").select("phrase"), places, "bit long"))


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    places = hashes & np.uint64(BITS - 1)
    return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _longer(hashes: np.ndarray, single: np.ndarray, length: int) -> np.ndarray:
    """The hashes of the ``length`` words from each on, from those of one word less."""
    whole = len(single) - length + 1
    return np.append(mix(hashes[:whole], single[length - 1 :]), hashes[whole:])


def border_hashes(texts: pa.Array, lang: str, known: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """A hash for each occurrence of a phrase that is not known although its two parts short of one word are."""
    codes, left, words = _words(texts)
    single = hashes = word_hashes(words)[codes]
    proposed = _has(known, hashes)
    for length in range(2, longest + 1):
        places = np.flatnonzero(proposed[:-1] & proposed[1:] & (left[:-1] >= length))
        if not len(places):
            return
        hashes = _longer(hashes, single, length)
        proposed = _has(known, hashes)
        yield mix(hashes[places[~proposed[places]]], word_hashes(pa.array([lang])))


def count_phrases(texts: pa.Array, lang: str, known: np.ndarray | None, border: np.ndarray | None, longest: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases that may be frequent and their numbers in some texts of a language.

    ``border`` has the high sums of the phrases that ``border_hashes`` finds.  Phrases around
    one of these have no sum of their own, and are counted if their parts are.  Without
    tables, single words are counted, and their sum under the empty phrase.
    """
    codes, left, words = _words(texts)
    if known is None:
        yield pa.array([""], pa.large_string()), np.array([len(codes)])
        yield words, np.bincount(codes, minlength=len(words))
        return
    single = hashes = word_hashes(words)[codes]
    proposed = _has(known, hashes)
    counted = np.zeros(len(codes), bool)
    for length in range(2, longest + 1):
        # Both parts count where one starts and where the next word starts.
        part = proposed | counted
        places = np.flatnonzero(part[:-1] & part[1:] & (left[:-1] >= length))
        if not len(places):
            return
        summed = proposed[places] & proposed[places + 1]
        hashes = _longer(hashes, single, length)
        proposed = _has(known, hashes)
        high = _has(border, mix(hashes[places], word_hashes(pa.array([lang]))) >> _BORDER_SHIFT)
        places = places[proposed[places] | ~summed | high]
        counted = np.zeros(len(codes), bool)
        counted[places] = True
        if len(places):
            ids = codes[places].astype(np.int64)
            for i in range(1, length):
                ids = pa.array(ids * len(words) + codes[places + i]).dictionary_encode().indices.to_numpy().astype(np.int64)
            counts = np.bincount(ids)
            place = np.empty(len(counts), np.int64)
            place[ids] = places
            yield pc.binary_join_element_wise(*(words.take(pa.array(codes[place + i])) for i in range(length)), _BLANK), counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, pa.Array]]]:
    """Some texts at a time, by language."""
    for batch in (part for whole in batches for part in slices(whole, 1)):
        yield [(lang.as_py(), batch.filter(pc.equal(batch.column(0), lang)).column(1)) for lang in pc.unique(batch.column(0))]


def _sent(docs: DataFrame, *tables: np.ndarray | None) -> Broadcast:
    # Few bits are set, so the tables get small on their way.
    return docs.sparkSession.sparkContext.broadcast([None if table is None else zstandard.compress(table.tobytes()) for table in tables])


def _received(sent: Broadcast) -> list[np.ndarray | None]:
    return [None if table is None else np.frombuffer(zstandard.decompress(table), np.uint8) for table in sent.value]


def _border(docs: DataFrame, known: np.ndarray, longest: int, least: float, ranges: int) -> np.ndarray:
    """A table with the sums of ``least`` or more over the negative border."""
    sent = _sent(docs, known)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table,) = _received(sent)
        for texts in _by_language(batches):
            found = [hashes >> _HALF for lang, own in texts for hashes in border_hashes(own, lang, table, longest)]
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.uint32), return_counts=True)
            yield from block_counts.ask(0, keys.astype(np.uint64) << _HALF, counts, ranges).to_batches()

    def high(rows: pa.Table) -> pa.Table:
        found = [keys[totals[:, 0] >= least] for keys, totals in zip(*block_counts.summed(rows), strict=True)]
        return pa.table({"bit": np.unique(np.concatenate(found) >> _BORDER_SHIFT).astype(np.int64)})

    return _table(map_batches(docs, ask, block_counts.ASKED).groupBy("range").applyInArrow(high, "bit long"))


def _counts(docs: DataFrame, known: np.ndarray | None, border: np.ndarray | None, longest: int, least: float) -> DataFrame:
    """How often each phrase occurs in each language, if ``least`` or more; see ``count_phrases``."""
    sent = _sent(docs, known, border)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _received(sent)
        for lang, own in (x for texts in _by_language(batches) for x in texts):
            for phrases, counts in count_phrases(own, lang, *tables, longest):
                entries = pc.binary_join_element_wise(pa.scalar(lang, pa.large_string()), phrases, _LINE).cast(pa.string())
                yield from pa.table({"entry": entries, "n": counts}).filter(pa.array(counts > 0)).to_batches(100_000)

    counts = map_batches(docs, count, "entry string, n long")
    # Few phrases repeat within a task, so summing before the shuffle would only cost time.
    summed = counts.repartition("entry").groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # No word holds a line end.
    return cut_lineage(summed.select(F.expr("substring_index(entry, '\n', -1)").alias("phrase"), "n", "entry")).select(
        F.expr("left(entry, length(entry) - length(phrase) - 1)").alias("lang"), "phrase", "n"
    )


def _closed(docs: DataFrame, least: float, longest: int, known: np.ndarray, ranges: int) -> DataFrame:
    """All phrases of two or more words that occur ``least`` times, whatever of them is known."""
    return _counts(docs, known, _border(docs, known, longest, least, ranges), longest, least)


def frequent_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = LEAST_COUNT,
    longest: int = LONGEST,
    sample: float = SAMPLE,
) -> DataFrame:
    """``lang``, ``phrase`` and its exact number ``n`` of occurrences, if ``least`` or more.

    Single words are included, and the empty phrase, whose number is that of all words.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    words = _counts(texts, None, None, longest, least)
    single = _places(words)
    ranges = block_counts.blocks_for(texts, "text")
    sampled = _closed(texts.sample(sample, seed=7), max(2.0, EASED * sample * least), longest, single, ranges)
    return words.unionByName(_closed(texts, least, longest, single | _places(sampled), ranges))


def collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``phrases`` is made by ``frequent_phrases``.  Cut after some of its words, a phrase
    with ``a`` occurrences has parts with ``l`` and ``r``; with ``n`` words in all, the
    cut scores floor(1000 a n / (l r)), the occurrences in thousandths of those that
    chance would give.  The lowest cut counts; ties go to the shortest first part.
    Phrases that never occur outside a longer one are left out.  Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, best first; ties go
    to the more frequent and then to the lesser phrase.
    """
    split = phrases.withColumn("words", F.split("phrase", " "))
    several = split.where(F.size("words") > 1)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = several.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    counts = lambda name, number: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(number))
    known = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
    totals = phrases.where(F.col("phrase") == "").select("lang", "n")
    scored = known.join(totals, "lang").withColumn(
        "score", F.expr("(1000 * cast(a as decimal(18)) * cast(n as decimal(15))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    )
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = several.where(F.size("words") > 2).select(
        "lang",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(2), F.size("words") - 1),
                    lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: part(start, size)),
                )
            )
        ).alias("phrase"),
        F.col("n").alias("around"),
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    own = lowest.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") < F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
