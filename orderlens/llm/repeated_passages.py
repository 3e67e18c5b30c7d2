"""Removal of passages that occur more than once in a corpus, found by recompression.

Texts are rewritten in rounds.  The first gives a word said exactly twice in a row one
name; each further round gives one name to pairs of neighbours whose first member is of
the left and whose second is of the right half of all names.  Names are hashes of what
they stand for, so they are the same in every document, and no round waits for a global
table of names.

Whether neighbours are joined depends on little around them.  So two equal passages are
rewritten alike but for their edges, and every name inside a repeated passage must
itself occur twice or more in the corpus.  Names that occur once thus rule out nearly all
passages.  Spark counts the names over all documents; then it counts the remaining
passages themselves, whole, which verifies them.

A passage is ``window`` consecutive words of one document.  Every word covered by a
passage that also starts elsewhere is removed, all copies alike.  Passages are compared
by 64-bit hashes: among ``n`` of them, two different ones are taken for equal with a
chance of about ``n * n / 2**65``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm import block_counts as bc
from orderlens.llm.tasks import release_memory, ship_package
from orderlens.llm.words import slices, word_codes

WINDOW_WORDS = 35
PAIR_ROUNDS = 2
#: A task works on so much text of its block at a time, which bounds its memory.
PART_BYTES = 2_000_000

_TWICE = np.uint64(0x5851F42D4C957F2D)


def names(words: np.ndarray, starts: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The names that stand for all ``words`` after ``rounds``, and where each begins.

    ``starts`` has the first word of every text; no name reaches over it.
    """
    n = len(words)
    first = np.zeros(n + 1, bool)
    first[starts[starts < n]] = True
    same = np.zeros(n + 1, bool)  # whether a word equals the one before it in its text
    same[1:n] = (words[1:] == words[:-1]) & ~first[1:n]
    twice = ~same[:-1] & same[1:]
    twice[:-1] &= ~same[2:]
    found = np.where(twice, bc.mix(words, np.full(n, _TWICE)), words)
    keep = np.ones(n, bool)
    keep[1:] = ~twice[:-1]
    at, found = np.flatnonzero(keep), found[keep]
    for i in range(rounds):
        left = (found >> np.uint64(20 + i)) & np.uint64(1) == 0
        joined = np.zeros(len(found), bool)
        joined[:-1] = left[:-1] & ~left[1:] & ~first[at[1:]]
        pairs = np.flatnonzero(joined)
        found = found.copy()
        found[pairs] = bc.mix(found[pairs], found[pairs + 1])
        keep = np.ones(len(found), bool)
        keep[pairs + 1] = False
        at, found = at[keep], found[keep]
    return found, at


def margin(rounds: int = PAIR_ROUNDS) -> int:
    """How many words from its edge a passage is rewritten alike wherever it occurs.

    A doubled word shows within two words; a name that stays alone depends on its
    neighbours, which span up to twice as many words after each round.
    """
    return 2 ** (rounds + 1)


def passages(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of the ``window`` words from each word on, as far as there are so many."""
    count = max(0, len(words) - window + 1)
    found, length, part, power = None, 0, words, 1
    while power <= window:  # part has a hash of the next ``power`` words
        if window & power:
            here = part[length : length + count]
            found = here if found is None else bc.mix(found, here)
            length += power
        part, power = bc.mix(part[:-power], part[power:]), 2 * power
    return found


def _possible(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Whether a whole passage of one text starts at each word."""
    n = len(words)
    ends = np.repeat(starts[1:], np.diff(starts))
    return np.arange(n) + window <= ends


def candidates(possible: np.ndarray, at: np.ndarray, once: np.ndarray, window: int, edge: int) -> np.ndarray:
    """The ``possible`` passages with no name inside their edges that occurs ``once``."""
    n = len(possible)
    after = np.append(at[1:], n)[once]
    begin, end = np.maximum(after + edge - window, 0), at[once] - edge + 1
    real = begin < end
    ruled_out = np.bincount(begin[real], minlength=n + 1) - np.bincount(end[real], minlength=n + 1)
    return possible & (np.cumsum(ruled_out)[:n] == 0)


def _merged(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys of all parts of a block, and whether each occurs once (1) or more often (2)."""
    keys, place = np.unique(np.concatenate([keys for keys, _ in counted]), return_inverse=True)
    return keys, np.minimum(np.bincount(place, np.concatenate([counts for _, counts in counted])), 2)


def covered(starts: np.ndarray, words: int, window: int) -> np.ndarray:
    """Whether each of ``words`` lies in one of the passages that begin at ``starts``."""
    begun = np.bincount(starts, minlength=words + 1) - np.bincount(starts + window, minlength=words + 1)
    return np.cumsum(begun)[:words] > 0


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words left with one space between.

    Columns of these names are replaced.  Null texts have no words.  ``window`` must be
    more than twice ``margin()``.
    """
    edge = margin()
    if window <= 2 * edge:
        raise ValueError(f"a passage needs more than {2 * edge} words")
    ship_package(docs.sparkSession)
    kept = docs.drop("n_words", "n_removed", "kept_text", "__block")
    blocks = bc.blocks_for(docs, text)
    dealt = kept.withColumn("__block", bc.block_of(F.col(key), F.col(text), blocks))
    column = [name.lower() for name in kept.columns].index(text.lower())

    def parts(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
        """Some rows at a time, with the codes, starts, distinct words and hashes of their texts."""
        for part in slices(table, column, PART_BYTES):
            codes, starts, distinct = word_codes(pa.concat_arrays(part.column(column).chunks))
            yield part, codes, starts, distinct, bc.word_hashes(distinct)[codes]
        release_memory()

    def ask_names(table: pa.Table) -> pa.Table:
        found = [np.unique(names(words, starts)[0], return_counts=True) for _, _, starts, _, words in parts(table)]
        return bc.ask(table["__block"][0].as_py(), *_merged(found), blocks)

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        read = [(starts, words, *names(words, starts)) for _, _, starts, _, words in parts(table)]
        distinct = _merged([np.unique(found, return_counts=True) for _, _, found, _ in read])[0]
        single = bc.read_answers(answers)[:, 0] < 2
        asked = []
        for starts, words, found, at in read:
            chosen = candidates(_possible(words, starts, window), at, single[np.searchsorted(distinct, found)], window, edge)
            asked.append(np.unique(passages(words, window)[np.flatnonzero(chosen)], return_counts=True))
        return bc.ask(table["__block"][0].as_py(), *_merged(asked), blocks)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = bc.read_answers(answers)
        results = []
        for part, codes, starts, distinct, words in parts(table):
            again = np.isin(passages(words, window), repeated) & _possible(words, starts, window)[: max(0, len(words) - window + 1)]
            gone = covered(np.flatnonzero(again), len(words), window)
            before = np.concatenate([[0], np.cumsum(~gone)])[starts]
            left = pa.ListArray.from_arrays(pa.array(before, pa.int32()), distinct.take(pa.array(codes[~gone])))
            n_words = np.diff(starts)
            result = part.drop_columns("__block")
            for name, values in {
                "n_words": pa.array(n_words),
                "n_removed": pa.array(n_words - np.diff(before)),
                "kept_text": pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            }.items():
                result = result.append_column(name, values)
            results.append(result)
        return pa.concat_tables(results)

    by_block = dealt.groupBy("__block")
    repeated_names = bc.totals_of(by_block.applyInArrow(ask_names, bc.ASKED))
    asked = by_block.cogroup(repeated_names.groupBy("block")).applyInArrow(ask_passages, bc.ASKED)
    schema = T.StructType([*kept.schema]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return by_block.cogroup(bc.repeated_of(asked).groupBy("block")).applyInArrow(cut, schema)
