"""Secrets in documents, found once for each text and rule.

Documents come back with every crawl or commit, mostly unchanged.  A ledger therefore
names each text by its digest and records which rules it was scanned for, and where they
matched.  ``scan_documents`` scans only texts and rules that the ledger does not pair yet,
adds them, and joins what the ledger knows back to every document that holds the text.  A
rule's version is a digest of its definition, so a changed rule scans all texts again and
the others none.

The ledger is a folder with two tables.  ``findings`` is written before ``scans``: after a
stop in between, the texts are scanned again and the same findings are read once.

Everything is made of built-in expressions.  Null texts count as empty.  Repeated rows
and ids are kept apart; columns other than the key and the text are left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.lineage import cut_lineage

#: Texts that still need a scan are broadcast by digest up to this number (some 10 MB).
BROADCAST_TEXTS = 100_000


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` or more characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.name}@{sha256(repr(self).encode()).hexdigest()[:16]}"


RULES: Sequence[Rule] = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,200}:[^\s/:@]{1,200}@"),
    Rule("prefixed_token", "(?:gh[pousr]|xox[abprs]|sk|pk|rk)[_-][A-Za-z0-9_-]{20,}"),
)

_SCANS = "blob string, rule string"
_FINDINGS = "blob string, rule string, start int, end int"


def _matches(text: Column, rule: Rule) -> Column:
    """The lengths of all matches of a rule, and of what stands before each."""
    lengths = lambda texts: F.transform(texts, F.length)
    found = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    return F.struct(
        F.lit(rule.version).alias("rule"),
        F.arrays_zip(
            lengths(F.split(text, rule.pattern, -1)).alias("gap"),
            lengths(found(0)).alias("length"),
            F.transform(found(rule.group), lambda x: F.length(x) >= rule.least).alias("kept"),
        ).alias("matches"),
    )


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The matches of the rules in ``todo``, for each distinct text."""
    text = F.col("text")
    due = [F.when(F.array_contains("todo", r.version) & text.rlike(r.pattern), _matches(text, r)) for r in rules]
    return texts.select("blob", "todo", F.filter(F.array(*due), lambda x: x.isNotNull()).alias("found"))


def _spans(scanned: DataFrame) -> DataFrame:
    """Where each match starts and ends, in characters."""
    by_rule = scanned.select("blob", F.explode("found").alias("found"))
    rows = by_rule.select("blob", "found.rule", F.posexplode("found.matches").alias("i", "match")).select("blob", "rule", "i", "match.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("i")
    ends = rows.where(F.col("length").isNotNull()).withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
    return ends.where("kept").select("blob", "rule", (F.col("end") - F.col("length")).alias("start"), "end")


def update_ledger(docs: DataFrame, ledger: str, text: str = "text", rules: Sequence[Rule] = RULES) -> int:
    """Scan what the ledger lacks for these documents; return the number of texts scanned."""
    spark = docs.sparkSession
    for name, schema in (("findings", _FINDINGS), ("scans", _SCANS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{ledger}/{name}")
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.sha2(whole.cast("binary"), 256).alias("blob"), whole.alias("text"))

    done = spark.read.schema(_SCANS).parquet(f"{ledger}/scans").groupBy("blob").agg(F.collect_set("rule").alias("done"))
    every = F.array(*(F.lit(r.version) for r in rules))
    todo = F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))
    due = cut_lineage(texts.select("blob").distinct().join(done, "blob", "left").select("blob", todo.alias("todo")).where(F.size("todo") > 0))
    if not (n := due.count()):
        return 0
    if n <= BROADCAST_TEXTS:
        texts = texts.join(F.broadcast(due.select("blob")), "blob", "left_semi")
    # Copies meet before the shuffle, so a text that occurs everywhere is no heavier than others.
    distinct = texts.groupBy("blob").agg(F.any_value("text").alias("text"))
    scanned = cut_lineage(_scan(distinct.join(due, "blob"), rules))
    _spans(scanned).write.mode("append").parquet(f"{ledger}/findings")
    scanned.select("blob", F.explode("todo").alias("rule")).write.mode("append").parquet(f"{ledger}/scans")
    return n


def scan_documents(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document's ``key`` and ``spans``: an array of rule, start and end (exclusive).

    Spans are in characters, by start and then in the order of the rules; those of one
    rule never overlap.  ``ledger`` is a folder in shared storage that this function
    creates or adds to.
    """
    update_ledger(docs, ledger, text, rules)
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)))
    findings = docs.sparkSession.read.schema(_FINDINGS).parquet(f"{ledger}/findings")
    findings = findings.where(F.col("rule").isin([r.version for r in rules])).distinct()
    span = F.struct("start", order[F.col("rule")].alias("order"), F.substring_index("rule", "@", 1).alias("rule"), "end")
    known = findings.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("found"))
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    plain = F.transform("found", lambda x: F.struct(x["rule"].alias("rule"), x["start"].alias("start"), x["end"].alias("end")))
    spans = F.coalesce(plain, F.array().cast("array<struct<rule:string,start:int,end:int>>"))
    return docs.select(key, blob.alias("__blob")).join(known.withColumnRenamed("blob", "__blob"), "__blob", "left").select(key, spans.alias("spans"))
