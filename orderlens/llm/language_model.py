"""Log-probabilities of documents by deleted interpolation of word n-grams.

The probability of a word after another mixes three estimates: how often it followed
that word, how often it occurred at all, and an even share for every word, known or
not.  The weights of the mixture depend on how often the word before was seen.  They
are learned by expectation-maximisation on held-out counts: a tenth of the learning
documents is deleted from the counts, and the weights that make it likeliest are kept.
Scores then use the counts of all learning documents.

Words and pairs of words are counted over the whole corpus, block by block (see
``block_counts``).  Only the held-out events, summed by the rounded logarithms of their
counts, and the table of weights pass through one task; neither grows with the corpus.

Texts are lower-cased (A to Z); every text ends with an end token.  Null texts are empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.llm import block_counts as bc
from orderlens.llm.tasks import ship_package
from orderlens.llm.words import word_codes

HELD_OUT_PARTS = 10
BUCKETS = 40

_END, _START = np.uint64(0x452821E638D01376), np.uint64(0xBE5466CF34E90C6D)
_PAIR = np.uint64(1)
# Rows that go to every block besides its counts, told apart by their range.
_SIZES, _WEIGHTS = -2, -1


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every token and of its pair with the one before, and each text's first token.

    Keys of single tokens are even, those of pairs and of the start of a text are odd.
    """
    codes, starts, distinct = word_codes(texts, lower=True)
    count = len(starts) - 1
    starts = starts + np.arange(count + 1)
    token = np.full(len(codes) + count, _END)
    is_word = np.ones(len(token), bool)
    is_word[starts[1:] - 1] = False
    token[is_word] = bc.word_hashes(distinct)[codes]
    token &= ~_PAIR
    before = np.roll(token, 1)
    before[starts[:-1]] = _START | _PAIR
    return token, bc.mix(before, token) | _PAIR, starts


def bucket_of(seen: np.ndarray) -> np.ndarray:
    """The bucket of a context that was seen so often: one for each power of two."""
    return np.minimum(np.log2(np.maximum(seen, 0.5)).astype(int) + 1, BUCKETS - 1) * (seen > 0)


def estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, tokens: float, distinct: float) -> np.ndarray:
    """The three estimates of each token's probability from its counts."""
    follows = pair / np.maximum(context, 1)
    return np.stack([follows, word / max(tokens, 1), np.full(len(word), 1 / (distinct + 1))], axis=1)


def learn_weights(events: np.ndarray, parts: np.ndarray, buckets: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each bucket by expectation-maximisation.

    ``parts`` has the estimates for each kind of held-out event and ``events`` how
    often it came.  Every bucket also gets ten events that are split as those of all
    buckets together, so that a rare one stays near the common weights.
    """

    def maximise(where: np.ndarray, size: int, prior: np.ndarray) -> np.ndarray:
        weights = np.full((size, 3), 1 / 3)
        for _ in range(rounds):
            joint = weights[where] * parts
            share = joint * (events / joint.sum(axis=1))[:, None]
            total = np.stack([np.bincount(where, weights=x, minlength=size) for x in share.T], axis=1) + prior
            weights = total / total.sum(axis=1, keepdims=True)
        return weights

    common = maximise(np.zeros_like(buckets), 1, np.full(3, 1e-3))
    return maximise(buckets, BUCKETS, 10 * common)


def score_documents(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all documents by a model of those where ``learns`` is true.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``unigram_score`` (log10 probability by counts of single tokens with half a count
    added to each) and ``score`` (log10 probability by the mixture).
    """
    ship_package(docs.sparkSession)
    # Learning documents that are deleted from the counts have blocks of their own.
    blocks = bc.blocks_for(docs, text)
    deleted_blocks = 1 + blocks // HELD_OUT_PARTS
    all_blocks = blocks + deleted_blocks
    texts = F.coalesce(text, F.lit(""))
    learning = F.coalesce(learns, F.lit(False))
    deleted = learning & (F.pmod(F.xxhash64(F.col(key), F.lit("held out")), F.lit(HELD_OUT_PARTS)) == 0)
    block = F.when(deleted, blocks + bc.block_of(F.col(key), texts, deleted_blocks))
    dealt = docs.select(
        F.col(key).alias("id"),
        texts.alias("text"),
        learning.alias("learns"),
        block.otherwise(bc.block_of(F.col(key), texts, blocks)).alias("block"),
    )

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's first token, the distinct keys, and where every token's pair, context and word are in them."""
        token, pair, starts = ngrams(pa.concat_arrays(table["text"].chunks))
        keys, place = np.unique(np.concatenate([token, pair, [_START | _PAIR]]), return_inverse=True)
        context = np.full(len(token), place[-1])
        follows = np.ones(len(token), bool)
        follows[starts[:-1]] = False
        places = place[: len(token)]
        context[follows] = places[np.flatnonzero(follows) - 1]
        return starts, keys, np.stack([place[len(token) : -1], context, places])

    def ask(table: pa.Table) -> pa.Table:
        starts, keys, (pair, _, word) = read(table)
        learns = table["learns"].to_numpy()
        weight = np.repeat(learns, np.diff(starts)).astype(float)
        counts = np.bincount(pair, weight, len(keys)) + np.bincount(word, weight, len(keys))
        counts[np.searchsorted(keys, _START | _PAIR)] = learns.sum()
        number = table["block"][0].as_py()
        columns = np.zeros((len(keys), 2))
        columns[:, int(number >= blocks)] = counts
        return bc.ask(number, keys, columns, all_blocks)

    def total(asked: pa.Table) -> pa.Table:
        keys, totals = bc.summed(asked)
        every, first = np.unique(np.concatenate(keys), return_index=True)
        single = np.concatenate(totals)[first][every & _PAIR == 0]
        sizes = [single[:, 0].sum(), single.sum(), (single.sum(axis=1) > 0).sum()]
        found = bc.answer(asked, totals)
        for name, size in zip(("kept", "tokens", "distinct"), sizes, strict=True):
            found = found.append_column(name, pa.array([int(size)] + [0] * (len(found) - 1), pa.int64()))
        return found

    def counts_of(answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """A block's counts, the sizes of the corpus, and the weights if they are there."""
        ranges = answers["range"].to_numpy()
        weights = answers.filter(pa.array(ranges == _WEIGHTS))["found"].to_pylist()
        sizes = answers.filter(pa.array(ranges == _SIZES)).select(["kept", "tokens", "distinct"]).to_pylist()
        weights = np.frombuffer(weights[0]).reshape(BUCKETS, 3) if weights else None
        return bc.read_answers(answers.filter(pa.array(ranges >= 0)), 2).astype(float), np.array([*sizes[0].values()]), weights

    def held_out(table: pa.Table, answers: pa.Table) -> pa.Table:
        """How often each combination of rounded counts came in the deleted documents."""
        if not len(table):
            return pa.table({x: pa.array([], pa.int64()) for x in ("pair", "context", "word", "kept", "distinct", "events")})
        _, _, places = read(table)
        counts, (kept, _, distinct), _ = counts_of(answers)
        with np.errstate(divide="ignore"):
            rounded = np.maximum(np.round(2 * np.log2(counts[:, 0])), -1).astype(np.int64)
        kinds, events = np.unique(rounded[places], axis=1, return_counts=True)
        same = {"kept": np.full(len(events), int(kept)), "distinct": np.full(len(events), int(distinct))}
        return pa.table(dict(zip(("pair", "context", "word"), kinds, strict=True)) | same | {"events": events})

    def learn(events: pa.Table) -> pa.Table:
        pair, context, word = (np.where((x := events[c].to_numpy()) < 0, 0, 2.0 ** (x / 2)) for c in ("pair", "context", "word"))
        parts = estimates(np.minimum(pair, context), context, word, events["kept"][0].as_py(), events["distinct"][0].as_py())
        weights = learn_weights(events["events"].to_numpy().astype(float), parts, bucket_of(np.round(context)))
        return pa.table({"found": pa.array([weights.tobytes()], pa.binary())})

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)])
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema.add(name, "long")
    schema.add("unigram_score", "double").add("score", "double")
    nothing = to_arrow_schema(schema).empty_table()

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):  # sizes and weights also reach blocks without documents
            return nothing
        starts, _, places = read(table)
        counts, (_, tokens, distinct), weights = counts_of(answers)
        pair, context, word = counts.sum(axis=1)[places]
        weights = np.full((BUCKETS, 3), 1 / 3) if weights is None else weights
        mixed = (weights[bucket_of(context)] * estimates(pair, context, word, tokens, distinct)).sum(axis=1)
        single = (word + 0.5) / (tokens + 0.5 * (distinct + 1))
        by_text = lambda x: np.add.reduceat(x, starts[:-1])
        return pa.table(
            {
                key: table["id"],
                "n_tokens": np.diff(starts),
                "n_known": by_text((word > 0).astype(np.int64)),
                "train_tokens": np.full(len(table), int(tokens)),
                "unigram_score": by_text(np.log10(single)),
                "score": by_text(np.log10(mixed)),
            }
        )

    sizes = "kept long, tokens long, distinct long"
    by_block = dealt.groupBy("block")
    answered = by_block.applyInArrow(ask, bc.ASKED).groupBy("range").applyInArrow(total, f"{bc.ANSWERED}, {sizes}")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(all_blocks - 1))).alias("block")
    corpus = answered.agg(*(F.sum(c).alias(c) for c in ("kept", "tokens", "distinct"))).select(
        every_block, F.lit(_SIZES).alias("range"), F.lit(None).cast("binary").alias("found"), "kept", "tokens", "distinct"
    )
    counted = answered.union(corpus)
    is_deleted = F.col("block") >= blocks
    kinds = ["pair", "context", "word", "kept", "distinct"]
    events = (
        dealt.where(is_deleted)
        .groupBy("block")
        .cogroup(counted.where(is_deleted).groupBy("block"))
        .applyInArrow(held_out, ", ".join(f"{c} long" for c in [*kinds, "events"]))
        .groupBy(*kinds)
        .agg(F.sum("events").alias("events"))
    )
    weights = events.groupBy().applyInArrow(learn, "found binary").select(
        every_block, F.lit(_WEIGHTS).alias("range"), "found", *(F.lit(0).cast("long").alias(c) for c in ("kept", "tokens", "distinct"))
    )
    return by_block.cogroup(counted.union(weights).groupBy("block")).applyInArrow(score, schema)
