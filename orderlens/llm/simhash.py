"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A document's 64-bit fingerprint takes a majority vote, bit by bit, over the hashes
of its word shingles.  Documents are linked when their fingerprints differ in few
bits, and every chain of links is one group.

Pairs are found by the pigeonring principle.  Cut into ``m`` segments on a ring, two
fingerprints within ``t`` bits have a segment from which, for every length ``l``, the
next ``l`` segments differ in no more than ``l * t / m`` bits together.  With
``m = 2 t + 1`` the first two segments of such a chain are equal, so they serve as
the key of a join; the longer prefixes prune candidates before the full distance.

Where many fingerprints share a key, pairs would grow with the square of their
number.  There, fingerprints are grouped by what they become when one bit flips:
two fingerprints within two bits meet in such a group, a group holds at most 65,
and all in it are within two bits of each other, so a link to its first is enough.

Only distinct fingerprints are compared; exact copies add no work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.components import connected_components
from orderlens.llm.tasks import map_batches
from orderlens.llm.words import slices
from orderlens.operators.lineage import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Beyond this many fingerprints with one key, flipped bits cost less than pairs.
PAIRED_KEY_ROWS = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a lower-cased text, as a signed 64-bit number; 0 without words."""
    words = text.split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.array([xxhash.xxh64_intdigest(x, HASH_SEED) for x in shingles], ">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every document; null texts have no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            texts = pc.ascii_lower(batch.column(1)).cast(pa.binary())
            found = [fingerprint(x, shingle_words) for x in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=[key, "fingerprint"]
            )

    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(texts, hashed, T.StructType([texts.schema[0], T.StructField("fingerprint", T.LongType())]))


def _segments(count: int) -> list[int]:
    """Bit masks of ``count`` segments, as signed 64-bit numbers."""
    ends = [64 * i // count for i in range(count + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _in_chain(differing: Column, start: Column, max_distance: int) -> Column:
    """Whether every prefix of the chain at ``start`` keeps within its share of the distance."""
    masks = _segments(2 * max_distance + 1)
    fits = F.lit(False)
    for first in range(len(masks)):
        ok, mask = start == first, 0
        for length in range(1, len(masks) + 1):
            mask |= masks[(first + length - 1) % len(masks)]
            if length > 2:
                ok &= F.bit_count(differing.bitwiseAND(F.lit(mask))) <= length * max_distance // len(masks)
        fits |= ok
    return fits


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` (1 or 2) bits.

    ``distinct`` has each ``fingerprint`` once.  Not every close pair is listed, but
    every close pair is connected through listed links between close fingerprints.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    masks = _segments(2 * max_distance + 1)
    f = F.col("fingerprint")
    starts = [
        F.struct(F.lit(i).alias("start"), f.bitwiseAND(F.lit(m | masks[(i + 1) % len(masks)])).alias("part"))
        for i, m in enumerate(masks)
    ]
    keys = distinct.select("fingerprint", F.inline(F.array(*starts)))
    shared = keys.groupBy("start", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = cut_lineage(keys.join(shared, ["start", "part"]))

    few = keys.where(F.col("n") <= PAIRED_KEY_ROWS)
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (
        few.select("start", "part", f.alias("a"))
        .join(few.select("start", "part", f.alias("b")), ["start", "part"])
        .where(F.col("a") < F.col("b"))
        .where(_in_chain(differing, F.col("start"), max_distance))
        .where(F.bit_count(differing) <= max_distance)
        .select("a", "b")
    )

    flips = [1 << i for i in range(63)] + [-(1 << 63), 0]
    many = keys.where(F.col("n") > PAIRED_KEY_ROWS).select("fingerprint").distinct()
    meeting = many.select("fingerprint", F.explode(F.array(*(f.bitwiseXOR(F.lit(x)) for x in flips))).alias("centre"))
    groups = meeting.groupBy("centre").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    if max_distance == 1:  # then only the centre itself is close to all others
        groups = groups.where(F.array_contains("near", F.col("centre"))).withColumn("first", F.col("centre"))
    else:
        groups = groups.withColumn("first", F.array_min("near"))
    stars = groups.select(F.col("first").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return pairs.union(stars.distinct())


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the least key in the document's group, its own if it is alone.
    """
    marked = cut_lineage(fingerprints(docs, key, text, shingle_words))
    first = cut_lineage(marked.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("n")))
    linked = connected_components(fingerprint_links(first.select("fingerprint"), max_distance))
    linked = linked.join(first, linked["node"] == first["fingerprint"])
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    groups = (
        linked.join(least, "component")
        .select("fingerprint", "least")
        .union(first.where("n > 1").join(linked, "fingerprint", "left_anti").select("fingerprint", "first"))
    )
    return marked.join(groups, "fingerprint", "left").select(
        key, "fingerprint", F.coalesce("least", key).alias("component_id")
    )
