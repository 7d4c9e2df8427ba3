"""Readable quality rules for documents: a decision list learned from labelled statistics.

Every text is read once, for a few counts. From those of labelled documents, sequential
covering learns an ordered list of rules, each a conjunction of thresholds such as
"more than 0.2 symbols a word and fewer than 300 words", and each rule becomes a branch of
one Spark conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.common import read_table, settle
from claimwise.llm.quality import is_held_out

WINDOW_WORDS = 8
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: What rules may put thresholds on, as expressions over COUNTS.
STATISTICS = {
    "words": "CAST(n_words AS DOUBLE)",
    "characters per word": "word_chars / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "repeated lines": "CAST(n_dup_lines AS DOUBLE)",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
}
#: Thresholds tried for each statistic: this many quantiles of the labelled documents.
CUTS = 100
MAX_RULES = 8
MAX_CONDITIONS = 3
#: A rule must be right on this share of the labelled documents kept aside for pruning.
MIN_PRECISION = 0.9


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW_WORDS words that occurs twice or more.

    Windows are compared by a 64-bit hash. Only texts in which two hashes are equal pay
    for sorting them to find the places.
    """
    def paired(hashes: Column, distance: int) -> Column:
        return bind(hashes, lambda a: F.zip_with(a, F.slice(a, distance + 1, F.size(a)),
                                                 lambda x, y: F.xxhash64(x, y)))

    # Hashes of one word, then of 2, 4 and 8 from each place on; the last places have no full window.
    hashes = paired(paired(paired(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    windows = F.slice(hashes, 1, F.size(words) - WINDOW_WORDS + 1)

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bind(placed, lambda s: F.filter(
            s, lambda w, k: (w["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (w["h"] == F.get(s, k - 1)["h"]))))
        return F.aggregate(
            F.sort_array(F.transform(repeats, lambda w: w["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).alias("n"),
                                  i.alias("last")),
            lambda s: s["n"])

    found = bind(windows, lambda hashes: F.when(F.size(hashes) > F.size(F.array_distinct(hashes)),
                                                covered(hashes)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, found).otherwise(0)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the numbers in COUNTS for every document.

    Words are runs of anything but ASCII white space. ``word_chars`` counts their code
    points, ``n_symbols`` the characters in SYMBOLS, and ``n_dup_lines`` the lines with a
    word that equal an earlier line. A null text counts as empty: all its numbers are zero.
    """
    body = docs.select("doc_id", F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    split = body.select(
        "doc_id", "text",
        F.when(trimmed != "", F.split(trimmed, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))
        .alias("words"))

    def without(characters: str) -> Column:
        return F.length(F.translate("text", characters, ""))

    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = [F.size("words"), without(SPACES), F.length("text") - without(SYMBOLS),
              bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))), repeated_words(F.col("words"))]
    return split.select("doc_id", *[c.cast("long").alias(name) for name, c in zip(COUNTS, counts)])


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic: at least ``bound``, or below it."""

    statistic: str
    at_least: bool
    bound: float

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value >= self.bound if self.at_least else value < self.bound

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.bound:g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule])


def decision(rules: list[Rule]) -> Column:
    """The rules as one conditional expression: the number of the first that holds, or null."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, start=1))):
        verdict = F.when(matches(rule), F.lit(number)).otherwise(verdict)
    return verdict


def reached(value: Column, bounds: list[float]) -> Column:
    """How many of the bounds a value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda bound: bound <= value))


def best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold that gains most information on the low-quality documents among ``rows``.

    One aggregate counts both classes between every two cuts; sums of these give the
    counts on either side of each cut. None if no threshold tells the classes apart.
    """
    counts = {(r["statistic"], r["slot"]): (r["bad"], r["good"]) for r in
              rows.select(F.explode("slots").alias("statistic", "slot"), "bad")
              .groupBy("statistic", "slot")
              .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()}
    best, found = 1e-9, None
    for statistic, bounds in cuts.items():
        slots = [counts.get((statistic, i), (0, 0)) for i in range(len(bounds) + 1)]
        bad, good = sum(b for b, _ in slots), sum(g for _, g in slots)
        if not bad or not good:
            return None
        below_bad = below_good = 0
        for bound, (b, g) in zip(bounds, slots):
            below_bad, below_good = below_bad + b, below_good + g
            for at_least, p, n in ((True, bad - below_bad, good - below_good), (False, below_bad, below_good)):
                gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                if gain > best:
                    best, found = gain, Condition(statistic, at_least, bound)
    return found


def prune(rule: Rule, rows: DataFrame) -> tuple[Rule, float]:
    """The start of a rule that does best on ``rows``, and the share of them it is right on."""
    starts = range(1, len(rule) + 1)
    counts = rows.agg(*[F.count_if(matches(rule[:k]) & (F.col("bad") == bad)).alias(f"{bad}{k}")
                        for k in starts for bad in (True, False)]).first()

    def share(k: int, prior: int = 0) -> float:
        p, n = counts[f"True{k}"], counts[f"False{k}"]
        return (p + prior) / max(p + n + 2 * prior, 1)

    k = max(starts, key=lambda k: (share(k, prior=1), -k))
    return rule[:k], share(k)


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """An ordered list of rules that find low-quality documents, learned from ``labels``.

    ``labels`` has doc_id and quality (1 good, 0 low); null labels and ids don't count, and
    a document labelled both ways is low. Two thirds of the labelled documents, chosen by
    their ids, grow each rule, one threshold at a time; the rest shorten it and decide
    whether it is kept. Documents that a rule covers are then left out. Learning ends when
    a rule is right on less than MIN_PRECISION of the documents it covers. Only counts
    reach the driver. Without documents of both classes there are no rules.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
             .agg((F.min("quality") < 1).alias("bad")))
    rows = statistics.join(known, "doc_id")
    wanted = F.array(*[F.lit(i / CUTS) for i in range(1, CUTS)])
    spread = rows.agg(*[F.percentile_approx(F.expr(e), wanted).alias(s) for s, e in STATISTICS.items()]).first()
    cuts = {s: sorted(set(spread[s] or [])) for s in STATISTICS}
    slots = [x for s, e in STATISTICS.items() for x in (F.lit(s), reached(F.expr(e), cuts[s]))]
    rows = settle(rows.select(*COUNTS, "bad", F.create_map(*slots).alias("slots"),
                              (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow")))
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        covered = rows.where("grow")
        while len(rule) < MAX_CONDITIONS and (condition := best_condition(covered, cuts)):
            rule += (condition,)
            covered = covered.where(condition.column())
        if not rule:
            break
        rule, precision = prune(rule, rows.where("NOT grow"))
        if precision < MIN_PRECISION:
            break
        rules.append(rule)
        rows = rows.where(~matches(rule))
    return rules


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every document, whether it fails the fixed base rule, and whether it is kept.

    The base rule rejects texts of fewer than 20 words and those with over 30 % of their
    words in repeated windows. Of the others, the learned rules reject some; ``rule`` is the
    number of the first that did. Null and empty texts fail the base rule. Other columns of
    ``docs`` are ignored, and repeated rows are judged each by itself.
    """
    statistics = settle(text_statistics(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = decision(learn_rules(statistics.where(~failed), labels))
    judged = statistics.select("doc_id", *COUNTS, failed.alias("base_failed"), verdict.alias("rule"))
    return judged.select("doc_id", *COUNTS, "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by rules learned from the labels that aren't held out."""
    return judge_documents(read_table(spark, data_dir, "documents"),
                           read_table(spark, data_dir, "labels").where(~is_held_out()))
