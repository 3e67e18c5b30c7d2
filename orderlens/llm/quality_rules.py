"""Quality of documents by weak supervision: rules vote, and expectation-maximisation weighs them.

Each rule looks at simple counts of a text and votes good or bad, or abstains.
Expectation-maximisation estimates from all votes, within bounds, how often each rule
votes each way on good and on bad documents, and every document gets its probability of
being good.  One bad vote can outweigh good ones from all other rules.  Only the number of documents with each pattern
of votes is brought together for this: at most 3 to the power of the rules.

Everything on documents is made of built-in expressions.  Null texts count as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lineage import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

@dataclass(frozen=True)
class Rule:
    """Votes bad or good where the condition on the signals holds, and else abstains."""

    name: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column]


def _share(name: str, of: str, good: float, bad: float) -> Rule:
    """Votes by how large one signal is against another: much is bad, little is good."""
    return Rule(f"{name} / {of}", lambda s: s[name] > bad * s[of], lambda s: s[name] <= good * s[of])


RULES: Sequence[Rule] = (
    _share("n_repeat_words", "n_words", good=0.02, bad=0.2),
    _share("n_symbols", "n_words", good=0.02, bad=0.1),
    _share("n_capitals", "word_chars", good=0.1, bad=0.3),
    _share("n_exclamations", "n_words", good=0.02, bad=0.1),
    Rule(
        "repeated lines",
        bad=lambda s: (s["n_dup_lines"] > 3) & (s["n_dup_lines"] > 0.3 * s["n_lines"]),
        good=lambda s: s["n_dup_lines"] == 0,
    ),
    Rule(
        "word length",
        bad=lambda s: ~s["word_chars"].between(3 * s["n_words"], 10 * s["n_words"]),
        good=lambda s: s["word_chars"].between(4 * s["n_words"], 8 * s["n_words"]),
    ),
    Rule(
        "closed lines",
        bad=lambda s: (s["n_lines"] > 4) & (s["n_closed_lines"] < 0.3 * s["n_lines"]),
        good=lambda s: s["n_closed_lines"] >= 0.7 * s["n_lines"],
    ),
)


def with_signals(docs: DataFrame, text: str = "text", into: str = "signals") -> DataFrame:
    """``docs`` with a struct ``into`` of counts that the rules read.

    ``n_repeat_words`` counts the words in five-word windows that occur twice or more
    in the text.  Most texts have none, and only the others get their windows sorted.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    start = docs.drop(into).withColumns(
        {
            "__words": F.array_remove(F.split(whole, f"{SPACE}+"), ""),
            "__lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    word = lambda i: F.get("__words", i)
    windows = F.when(
        F.size("__words") >= WINDOW_WORDS,
        F.transform(
            F.sequence(F.lit(0), F.size("__words") - WINDOW_WORDS),
            lambda i: F.xxhash64(*(word(i + k) for k in range(WINDOW_WORDS))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = start.withColumn("__windows", windows)
    # Windows with their places, sorted, so that equal ones are neighbours.
    ordered = hashed.withColumn(
        "__ordered",
        F.when(
            F.size(F.array_distinct("__windows")) < F.size("__windows"),
            F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    at = lambda i: F.get("__ordered", i)["h"]
    again = F.filter("__ordered", lambda x, i: F.coalesce(x["h"] == at(i - 1), F.lit(False)) | F.coalesce(x["h"] == at(i + 1), F.lit(False)))
    placed = ordered.withColumn("__places", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("__places", lambda p, i: F.least(F.lit(WINDOW_WORDS), F.get("__places", i + 1) - p)),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    signals = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("__lines"),
        "n_capitals": F.length(F.regexp_replace(whole, r"\P{Lu}+", "")),
        "n_exclamations": F.length(F.regexp_replace(whole, "[^!]+", "")),
        "n_closed_lines": F.size(F.filter("__lines", lambda line: line.rlike(r"""[.!?"'”»]\s*$"""))),
    }
    struct = F.struct(*(count.cast("bigint").alias(name) for name, count in signals.items()))
    return placed.withColumn(into, struct).drop("__words", "__lines", "__windows", "__ordered", "__places")


def votes(signals: str = "signals", rules: Sequence[Rule] = RULES) -> Column:
    """One character a rule: ``-`` bad, ``+`` good, ``0`` no vote."""
    s = F.col(signals)
    return F.concat(*(F.when(r.bad(s), "-").when(r.good(s), "+").otherwise("0") for r in rules))


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and how often each rule's votes on good and on bad ones are bad."""

    good: float
    bad_votes: Sequence[tuple[float, float]]

    def weights(self) -> list[dict[str, float]]:
        """The log odds of a good document that each vote of each rule adds."""
        return [{"-": math.log(g / b), "+": math.log((1 - g) / (1 - b)), "0": 0.0} for g, b in self.bad_votes]

    def probability(self, pattern: str) -> float:
        """The probability that a document with these votes is good."""
        odds = math.log(self.good / (1 - self.good))
        odds += sum(weight[vote] for weight, vote in zip(self.weights(), pattern, strict=True))
        return 1 / (1 + math.exp(-odds))

    def probability_of(self, votes: Column) -> Column:
        """``probability`` as an expression on a column of votes."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for i, weight in enumerate(self.weights()):
            vote = F.substring(votes, i + 1, 1)
            odds += F.when(vote == "-", weight["-"]).when(vote == "+", weight["+"]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(
    patterns: Mapping[str, int], rounds: int = 100, false_alarms: float = 0.002, detection: float = 0.25
) -> VoteModel:
    """Expectation-maximisation over the number of documents with each pattern of votes.

    Different rules see different faults, so it starts from the view that a document
    without a bad vote is good; the votes then settle what each rule's word is worth.
    An abstention says nothing.  Faults that exclude each other do not fit a model of
    independent votes, which would merge the two classes.  So a rule is never taken to
    vote bad on more than ``false_alarms`` of the good documents, nor on less than
    ``detection`` of the bad ones.  Where a rule errs more often, good documents are lost.
    """
    total = sum(patterns.values())
    good = {p: 0.1 if "-" in p else 0.9 for p in patterns}
    model = VoteModel(0.5, [(false_alarms, 0.5)] * len(next(iter(patterns), "")))
    for _ in range(rounds if total else 0):
        rates = []
        for i in range(len(model.bad_votes)):
            # One vote of each kind on either class keeps the rates from 0 and 1.
            voted = [(n * good[p], n * (1 - good[p]), p[i] == "-") for p, n in patterns.items() if p[i] != "0"]
            on_good = (sum(g for g, _, bad in voted if bad) + 1) / (sum(g for g, _, _ in voted) + 2)
            on_bad = (sum(b for _, b, bad in voted if bad) + 1) / (sum(b for _, b, _ in voted) + 2)
            on_good = min(on_good, false_alarms)
            rates.append((on_good, max(on_bad, detection)))
        share = (sum(n * good[p] for p, n in patterns.items()) + 1) / (total + 2)
        model = VoteModel(share, rates)
        good = {p: model.probability(p) for p in patterns}
    return model


def fit_documents(signalled: DataFrame, signals: str = "signals", rules: Sequence[Rule] = RULES) -> VoteModel:
    """The model of all documents of a table made by ``with_signals``."""
    counts = signalled.groupBy(votes(signals, rules).alias("votes")).count().collect()
    return fit_votes({r["votes"]: r["count"] for r in counts})


def basic_failure(signals: str = "signals") -> Column:
    """Too few words to judge, or more than a fifth of them in repeated windows."""
    s = F.col(signals)
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def good_documents(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that pass the basic checks and are good with probability ``least`` or more.

    Signals take far longer to compute than to store, so they are written once with the
    documents, to the checkpoint folder.
    """
    signalled = cut_lineage(with_signals(docs, text, "__signals"))
    model = fit_documents(signalled, "__signals")
    good = ~basic_failure("__signals") & (model.probability_of(votes("__signals")) >= least)
    return signalled.where(good).drop("__signals")
