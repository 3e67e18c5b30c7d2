"""Allow and block verdicts for urls: explicit rules first, then boosted trees.

A rule is a host and a path prefix, such as ``example.org/news/``.  It holds for its
host and all subdomains; the longest rule that fits a url decides.  Urls without a
rule are judged by gradient-boosted trees on lexical features: lengths, depth, share
of digits, entropy, number of parameters, and how often labelled urls with the same
host ending were blocked.

All work on urls is made of built-in expressions and Spark's own tree learner.  Null
urls, and those without ``://``, have an empty host and path and are allowed.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in host names that mark gambling, pill, spam and tracking sites.
BLOCKED_HOST_WORDS = ("casino", "bets", "pills", "spam", "ads", "porn", "viagra", "warez")
TRAINING_ROWS = 20_000
ENTROPY_CHARACTERS = string.ascii_lowercase + string.digits + "-."

FEATURES = (
    "host_length",
    "path_length",
    "url_length",
    "depth",
    "host_labels",
    "host_hyphens",
    "digit_ratio",
    "parameters",
    "host_entropy",
    "suffix_blocked",
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, else null; of equally long ones, the first by name."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def host_suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def with_features(urls: DataFrame, suffixes: DataFrame, blocked: float) -> DataFrame:
    """``urls`` (with ``url``, ``host`` and ``path``) and the columns in ``FEATURES``.

    ``suffixes`` has ``suffix`` and ``suffix_blocked`` of the training urls and as many
    rows at most; ``blocked`` stands for endings that are not there.
    """
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    length = F.greatest(F.length(host), F.lit(1))
    entropy = F.lit(0.0)
    for character in ENTROPY_CHARACTERS:
        share = (F.length(host) - F.length(F.replace(host, F.lit(character), F.lit("")))) / length
        entropy -= F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return (
        urls.withColumns(
            {
                "host_length": F.length(host),
                "path_length": F.length(path),
                "url_length": F.length(url),
                "depth": F.regexp_count(path, F.lit("/[^/]")),
                "host_labels": F.regexp_count(host, F.lit("[^.]+")),
                "host_hyphens": F.regexp_count(host, F.lit("-")),
                "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
                "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")),
                "host_entropy": entropy,
                "suffix": host_suffix(host),
            }
        )
        .join(F.broadcast(suffixes), "suffix", "left")
        .withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(blocked)))
        .drop("suffix")
    )


class UrlFilter:
    """Boosted trees on lexical features, trained on labelled urls.

    ``labelled`` has ``url``, ``host``, ``path`` and ``blocked`` (boolean).  At most
    ``training_rows`` of its urls are used, chosen by a hash; with one kind of label
    only, every url gets that label, and without any, none is blocked.
    """

    def __init__(self, labelled: DataFrame, training_rows: int = TRAINING_ROWS, trees: int = 10, depth: int = 4):
        sample = labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("blocked")).dropna()
        sample = sample.orderBy(F.xxhash64("url"), "url", "blocked").limit(training_rows).persist()
        try:
            rows, mean = sample.agg(F.count(F.lit(1)), F.avg("blocked")).first()
            self._blocked: float = mean or 0.0
            by_suffix = sample.groupBy(host_suffix(F.col("host")).alias("suffix"))
            smooth = (F.sum("blocked") + 10 * self._blocked) / (F.count(F.lit(1)) + 10)
            found = by_suffix.agg(smooth.alias("suffix_blocked")).collect()
            self._suffixes = labelled.sparkSession.createDataFrame(found, "suffix string, suffix_blocked double")
            self._model: GBTClassificationModel | None = None
            if rows and 0 < mean < 1:
                learner = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, maxBins=32, stepSize=0.3, seed=1)
                self._model = learner.fit(self._vectors(sample))
        finally:
            sample.unpersist()

    def _vectors(self, urls: DataFrame) -> DataFrame:
        featured = with_features(urls, self._suffixes, self._blocked)
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured).drop(*FEATURES)

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``block_probability``."""
        if self._model is None:
            return urls.withColumn("block_probability", F.lit(float(self._blocked)))
        judged = self._model.transform(self._vectors(urls))
        probability = vector_to_array("probability")[1]
        return judged.withColumn("block_probability", probability).select(*urls.columns, "block_probability")


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, bool],
    key: str = "page_id",
    url: str = "url",
    host_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of every page.

    ``rules`` maps each rule to whether it allows.  The trees learn from hosts with a
    word of ``host_words`` as blocked, and from other urls that a rule allows as allowed;
    a rule that blocks part of a site says nothing about how bad urls look.
    """
    page = F.col(url)
    urls = pages.select(F.col(key), page.alias("url"), host_of(page).alias("host"), path_of(page).alias("path"))
    urls = urls.withColumns({c: F.coalesce(c, F.lit("")) for c in ("host", "path")})
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    allowing = F.coalesce(F.col("rule").isin([r for r, allows in rules.items() if allows]), F.lit(False))
    known_bad = F.col("host").rlike(rf"(^|[.-])({'|'.join(host_words)})([.-]|$)")
    labelled = urls.where(known_bad | allowing).withColumn("blocked", known_bad)
    judged = UrlFilter(labelled).judge(urls)
    by_model = (F.col("block_probability") >= 0.5) & (F.col("host") != "")
    blocks = F.when(F.col("rule").isNull(), by_model).otherwise(~allowing)
    return judged.select(
        key, "host", "path", "rule", F.when(blocks, "block").otherwise("allow").alias("verdict"), "block_probability"
    )
