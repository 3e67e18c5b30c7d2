"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it kept,
and the folder of tables.  ``run`` applies them all and writes the result of each but
the last as Parquet in the shared checkpoint folder, so that a lost executor costs no
more than the stage at hand.  All but the last return the columns of their input.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_classifier, packing, quality_rules, repeated_passages, simhash
from orderlens.operators.lineage import checkpoint_dir

#: Documents that the classifier finds less likely to be good are dropped.
LEAST_SCORE = 0.3


def drop_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighed quality rules find good."""
    return quality_rules.good_documents(docs)


def drop_by_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the byte-level classifier finds good.

    It learns from the labelled ones among all documents, as the rules have already
    taken most bad examples out of ``docs``.
    """
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    network = byte_classifier.train(*tables, "quality")
    scored = byte_classifier.with_scores(docs, network, into="__score")
    return scored.where(F.col("__score") >= LEAST_SCORE).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row with the least id of each group of near duplicates; null ids come last.

    Ids may repeat or be null, so a number tells the rows apart.  It is written once
    with them, as it could differ each time that it is computed.
    """
    path = f"{checkpoint_dir(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("__row").alias("row"))
    groups = simhash.near_duplicates(numbered.select(place.alias("place"), "text"), "place")
    extra = groups.where("place.row <> component_id.row").select(F.col("place.row").alias("__row"))
    return numbered.join(extra, "__row", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur more than once.

    Texts that lose nothing keep their white space; a count of characters is renewed.
    """
    cut = repeated_passages.remove_repeats(docs)
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, and their places in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize_pieces(docs, tokenizer))


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_by_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's ``documents``."""
    shared = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{shared}/{i}")
        docs = spark.read.parquet(f"{shared}/{i}")
    return STAGES[-1][1](spark, docs, folder)
