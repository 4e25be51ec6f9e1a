"""Quality rules: decision lists learned from labelled documents.

Sequential covering: each rule is a conjunction of thresholds on text
statistics, grown until it covers few good documents, pruned on rows held back,
and then taken out of the training rows before the next rule is grown. The list
becomes one Spark conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.text import words
from flightlake.session import materialize

# What rules may test. Shares are per word, so that they mean the same at any length.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / n_words",
    "shout_share": "n_shouts / n_words",
    "capital_share": "n_capitals / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_words",
}
CUTS = (0.05, 0.2, 0.5, 0.8, 0.9, 0.95)
# Rules are learned from about this many labelled documents at most.
LEARNED_FROM = 100_000


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """Statistics of every whole text: doc_id and `carried` columns, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_shouts (exclamation marks), n_capitals and
    base_failed. A null text counts as empty.

    Repeated three-word windows are found by sorting a document's own window
    hashes, so no row leaves its task."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_shouts", "n_capitals"]
    counts = ["doc_id", *carried, *counts]
    counted = docs.select("doc_id", *carried, text.alias("text"), words(F.col("text")).alias("words"), lines.alias("lines")).select(
        "doc_id",
        *carried,
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_shouts"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    windows = counted.select(*counts, F.expr("""
        if(n_words < 3, cast(array() as array<bigint>),
           transform(slice(words, 1, size(words) - 2), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))) as windows
    """))
    by_hash = windows.select(*counts, F.expr("""
        if(size(array_distinct(windows)) = size(windows), null,
           sort_array(transform(windows, (w, i) -> named_struct('w', w, 'i', i)))) as by_hash
    """))
    starts = by_hash.select(*counts, F.expr("""
        sort_array(transform(
            filter(by_hash, (x, k) -> x.w = get(by_hash, k - 1).w or x.w = get(by_hash, k + 1).w),
            x -> x.i)) as starts
    """))
    # A window adds the words up to the next repeated window's start, three at most.
    repeated = F.expr("""
        coalesce(aggregate(
            transform(starts, (s, k) -> least(3, coalesce(get(starts, k + 1) - s, 3))), 0L, (sum, n) -> sum + n), 0L)
    """)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = starts.select(*counts, repeated.alias("n_repeat_words")).withColumn("base_failed", failed)
    # From a generator, so that a filter on the statistics doesn't take in their expressions.
    return measured.select(F.inline(F.array(F.struct("*"))))


class Condition(NamedTuple):
    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.cut if self.above else value <= self.cut


class Cell(NamedTuple):
    """Labelled documents whose features lie between the same cuts."""

    bins: tuple[int, ...]
    grow_bad: int
    grow_good: int
    prune_bad: int
    prune_good: int


def sample_labels(labels: DataFrame, most: int = LEARNED_FROM) -> DataFrame:
    """The labels to learn from: doc_id and bad, of about `most` documents at most.

    Which ones is up to a hash of the doc_id, so reruns agree. Repeated labels count once."""
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 0).alias("bad")).distinct()
    parts = 1_000_000
    drawn = parts * most // max(most, known.count())
    return known.where(F.pmod(F.xxhash64("doc_id", F.lit("rules")), F.lit(parts)) < drawn)


def cells(measured: DataFrame, labels: DataFrame, cuts: Sequence[float] = CUTS) -> tuple[list[list[float]], list[Cell]]:
    """Cut points per feature, and label counts per cell of the grid they span.

    `labels` come from `sample_labels`, so there are no more cells than it draws
    documents. Those that passed the base limits are counted, by Spark; a third of
    them is held back for pruning."""
    labelled = (
        measured.where("not base_failed")
        .join(F.broadcast(labels), "doc_id")
        .select("doc_id", "bad", *[F.expr(v).alias(k) for k, v in FEATURES.items()])
    )
    labelled = materialize(labelled)
    # Quantiles of the bad documents too, which may be too few to show among all.
    quantiles = [F.percentile_approx(v, list(cuts), 10_000) for k in FEATURES for v in (F.col(k), F.when(F.col("bad"), F.col(k)))]
    row = labelled.agg(*quantiles).first()
    points = [sorted({*(row[2 * f] or []), *(row[2 * f + 1] or [])}) for f in range(len(FEATURES))]
    bins = [sum((F.when(F.col(k) > c, 1).otherwise(0) for c in p), F.lit(0)).alias(k) for k, p in zip(FEATURES, points)]
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    sums = [F.count_if(where & bad) for where, bad in product((~held, held), (F.col("bad"), ~F.col("bad")))]
    grid = labelled.select(*bins, "bad", held.alias("held"), "doc_id").groupBy(*FEATURES).agg(*sums)
    n = len(FEATURES)
    return points, [Cell(tuple(r[:n]), *r[n:]) for r in grid.collect()]


def learn_rules(points: list[list[float]], grid: list[Cell], precision: float = 0.95, longest: int = 3, least: int = 10) -> list[list[Condition]]:
    """An ordered list of rules that reject, each a list of conditions.

    A rule stays if at least `precision` of the documents it covers, in the
    growing and the held-back rows together, are bad, and it covers `least` bad ones. If
    not, the next best first condition is tried; the list ends when none is left.
    Without labels there are no rules."""
    grid = sorted(grid)
    bins = np.array([cell.bins for cell in grid], np.int64).reshape(-1, len(FEATURES))
    counts = np.array([cell[1:] for cell in grid], np.int64).reshape(-1, 4)
    holds = {(f, above, k): (bins[:, f] > k) == above for f, p in enumerate(points) for k in range(len(p)) for above in (True, False)}
    count = lambda some: counts[some].sum(0).tolist()

    def gain(before: np.ndarray, after: np.ndarray) -> float:
        (was_bad, was_good, *_), (bad, good, *_) = count(before), count(after)
        return bad * (math.log2(bad / (bad + good)) - math.log2(was_bad / (was_bad + was_good))) if bad else 0.0

    def covered(rule: list[tuple]) -> np.ndarray:
        return np.logical_and.reduce([left, *(holds[t] for t in rule)])

    def worth(rule: list[tuple]) -> float:
        *_, bad, good = count(covered(rule))
        return (bad - good) / (bad + good) if bad + good else -1.0

    rules, left, failed = [], np.ones(len(grid), bool), set()
    while count(left)[0]:
        rule = []
        while len(rule) < longest and count(covered(rule))[1]:
            some = covered(rule)
            best, test = max(((gain(some, some & holds[t]), t) for t in holds if rule or t not in failed), default=(0, None))
            if best <= 0:
                break
            rule.append(test)
        if not rule:
            break
        first = rule[0]
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)
        grow_bad, grow_good, prune_bad, prune_good = count(covered(rule))
        bad, good = grow_bad + prune_bad, grow_good + prune_good
        if bad < least or bad < precision * (bad + good):
            failed.add(first)
            continue
        rules.append([Condition(list(FEATURES)[f], above, points[f][k]) for f, above, k in rule])
        left, failed = left & ~covered(rule), set()
    return rules


def rule_number(rules: list[list[Condition]]) -> Column:
    """The number, from 1, of the first rule that a measured document meets; else null."""
    number = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column()
        number = F.when(meets, F.lit(n)).otherwise(number)
    return number


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of `measure`, with rejected_by (the rule's number) and kept.

    Documents under 50 words, or with over half of their words in repeated
    windows, fail at once; the learned list judges the rest. Labels without a
    document, and documents without a label, do no harm."""
    measured = materialize(measure(docs))
    rules = learn_rules(*cells(measured, sample_labels(labels)))
    judged = measured.withColumn("rejected_by", F.when(~F.col("base_failed"), rule_number(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that `judge` keeps, with their own columns. Rules are learned
    from the same documents' labels; then each text is measured where it is read."""
    known = sample_labels(labels)
    learned_from = docs.join(F.broadcast(known.select("doc_id").distinct()), "doc_id", "left_semi")
    rules = learn_rules(*cells(measure(learned_from), known))
    measured = measure(docs.select("doc_id", "text", F.struct(*docs.columns).alias("whole_document")), "whole_document")
    return measured.where(~F.col("base_failed") & rule_number(rules).isNull()).select("whole_document.*")
