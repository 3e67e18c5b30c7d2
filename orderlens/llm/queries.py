"""The corpus operators applied to a folder of tables: one function for each query."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    alignment,
    byte_bpe,
    byte_classifier,
    collocations,
    language_model,
    packing,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    url_filter,
    vector_search,
)
from orderlens.operators.lineage import checkpoint_dir, cut_lineage


#: Which sites to take pages from: whether a host and path prefix is allowed.
URL_RULES = {
    "org/": True,
    "example.org/es/": False,
    "example.org/en/1": False,
    "com/fr/": True,
    "com/de/": False,
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    docs = _table(spark, folder, "documents")
    pieces = packing.tokenize_pieces(docs, _tokenizer_file("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(digests)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def key_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown = sharding.shard_of(F.col("doc_id"), [1.0] * (shards + 1))
    return sharding.assign_shards(docs, [1.0] * shards).withColumn("grown_shard", grown)


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether weighed quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    signalled = cut_lineage(quality_rules.with_signals(docs).drop("text"))
    model = quality_rules.fit_documents(signalled)
    good = model.probability_of(quality_rules.votes())
    failed = quality_rules.basic_failure()
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return signalled.select(
        "doc_id",
        *(F.col("signals")[name].alias(name) for name in base),
        failed.alias("base_failed"),
        (~failed & (good >= 0.5)).alias("kept"),
        good.alias("good_probability"),
    )


def classifier_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by a byte-level network, trained without the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = byte_classifier.in_part(F.col("doc_id"), 3, 1)
    network = byte_classifier.train(docs, _table(spark, folder, "labels").where(~held_out), "quality")
    return byte_classifier.with_scores(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by rules for its site or else by how its url looks."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document after the removal of repeated passages."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by word n-grams learned without the held-out fifth."""
    held_out = byte_classifier.in_part(F.col("doc_id"), 5, 1)
    scores = language_model.score_documents(_table(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, weighed by corpus-wide counts."""
    files = (_tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_documents(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document.

    The ledger of what was scanned is kept for each folder, so a later run scans new texts only.
    """
    ledger = f"{checkpoint_dir(spark)}/secret-ledger-{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    found = secret_scan.scan_documents(_table(spark, folder, "documents"), ledger)
    base = ("assign", "access", "hex")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["rule"] == kind)).cast("long")
    as_text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(as_text(F.filter("spans", lambda x: x["rule"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )


def strongest_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(collocations.frequent_phrases(_table(spark, folder, "documents")))
