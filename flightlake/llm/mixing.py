"""A mix of sources near given weights, by Sainte-Laguë apportionment.

The mix is made of blocks of equally many words; each goes to the source with the
highest quotient target / (2k + 1), where k is what the source has won so far. Blocks
are so small that every source wins many. The words of each source lie on one
line, documents in a seeded order; the source gives its whole line as often as its
blocks allow, then the words at the line's start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.text import count_words
from flightlake.session import materialize

# The source with the smallest target has about this many blocks, of a word at least.
LEAST_BLOCKS = 200
LINE_PARTS = 4096
MOST = 3


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int = MOST) -> DataFrame:
    """The words each source should give: (source, source_size, n_source, target).

    Sources in code-point order, null last, have the given weights in turn, and
    share as many words as there are. None gives over `most` times what it has;
    what it can't give is shared by the others by weight. In order of
    most * size / weight, the sources that reach their limit come first, so one
    pass finds the share per weight of the rest."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    ranked = by_source.withColumn(
        "n_source", (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1).cast("int")
    ).select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), (F.col("n_source") % len(weights) + 1)).cast("double").alias("weight"),
        (F.col("source_size") * float(most)).alias("limit"),
    )
    fill = everything.orderBy(F.col("limit") / F.col("weight"), "n_source")
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = ranked.withColumn("per_weight", left / F.sum("weight").over(onward)).withColumn(
        "level", F.min(F.when(F.col("limit") > F.col("per_weight") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "per_weight"))).over(everything)["per_weight"]
    )
    target = F.least("limit", F.coalesce("level", F.lit(0.0)) * F.col("weight"))
    return shared.select("source", "source_size", "n_source", target.alias("target"))


def divisors(targets: DataFrame, blocks: int) -> tuple[float, float]:
    """Two numbers, equal or next to each other, between which lies the divisor that
    gives away so many blocks.

    Giving blocks one by one to the highest quotient target / (2k + 1) ends with
    target / divisor blocks for each source, rounded, for one common divisor. More are
    given by the first number, or as many, and fewer by the second, or as many."""
    total, n, largest = targets.agg(F.sum("target"), F.count("*"), F.max("target")).first()
    low, high = total / (blocks + n), total / (blocks - n) if blocks > n else 3 * largest
    while high - low > 1e-13 * high:
        tries = [low + (high - low) * k / 33 for k in range(1, 33)]
        given = list(targets.agg(*[F.sum(F.round(F.col("target") / d)) for d in tries]).first())
        if blocks in given:
            return (tries[given.index(blocks)],) * 2
        low = max([low, *(d for d, n in zip(tries, given) if n > blocks)])
        high = min([high, *(d for d, n in zip(tries, given) if n < blocks)])
    return low, high


def apportion(targets: DataFrame, blocks: int) -> DataFrame:
    """The blocks of each source (n_source, blocks), by Sainte-Laguë. Of equal
    quotients for the last blocks, the first sources win."""
    low, high = divisors(targets, blocks)
    won = targets.select("n_source", *[F.round(F.col("target") / d).cast("long").alias(k) for k, d in (("most", low), ("blocks", high))])
    if low == high:
        return won.select("n_source", "blocks")
    left = blocks - won.agg(F.sum("blocks")).first()[0]
    tied = won.where("most > blocks").select("n_source").orderBy("n_source").limit(left).withColumn("more", F.lit(1))
    return won.join(tied, "n_source", "left").select("n_source", (F.col("blocks") + F.coalesce("more", F.lit(0))).alias("blocks"))


def quotas(targets: DataFrame, most: int = MOST) -> DataFrame:
    """The words that each source gives (n_source, quota), at most `most` times what it has."""
    some = targets.where("target > 0")
    total, smallest = some.agg(F.sum("target"), F.min("target")).first()
    if not total:
        return some.selectExpr("n_source", "0L as quota")
    blocks = max(1, round(total / max(1.0, smallest / LEAST_BLOCKS)))
    words = F.round(F.col("blocks") * F.lit(total / blocks)).cast("long")
    return apportion(some, blocks).join(some, "n_source").select("n_source", F.least(words, most * F.col("source_size")).alias("quota"))


def line_parts(docs: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Each source's line in up to LINE_PARTS parts: where the part starts, and the
    source's quota. Its size depends on the number of sources only."""
    parts = materialize(docs.groupBy("source", "no_source", "part").agg(F.sum("size").alias("size")))
    sources = parts.select(F.when(~F.col("no_source"), F.col("source")).alias("source"), "size")
    targets = materialize(source_targets(sources, weights, most))
    targets = targets.join(quotas(targets, most), "n_source", "left").fillna(0, ["quota"])
    targets = targets.withColumn("no_source", F.col("source").isNull()).withColumn("source", F.coalesce("source", F.lit("")))
    before = Window.partitionBy("source", "no_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(targets, ["source", "no_source"])
    return placed.select("source", "no_source", "part", "start", "source_size", "target", "quota")


def take_words(docs: DataFrame, weights: Sequence[int], most: int = MOST, seed: int = 1) -> DataFrame:
    """Per document of `docs`: `doc` (a struct of its columns), size, source_size,
    target and taken, the words that the mix takes of it, repeats counted; and copies,
    how often a mix of whole documents has it.

    The documents cross one shuffle, in parts of a source's line, so a source
    that holds most rows is spread like the others. Results depend on the
    documents and the seed only. Documents without words give none; a null
    source is a source of its own."""
    sized = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.col("source").isNull().alias("no_source"),
        count_words(F.col("text")).alias("size"),
        F.col("doc_id").alias("id"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
    sized = sized.withColumn("part", F.pmod("draw", F.lit(LINE_PARTS)))
    parts = line_parts(sized, weights, most)
    before = Window.partitionBy("source", "no_source", "part").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).join(parts, ["source", "no_source", "part"])
    taken = F.expr("if(size = 0, 0L, size * (quota div source_size) + greatest(0L, least(size, quota % source_size - start - offset)))")
    # A whole document is in if that comes nearer the quota; no source with a quota gives nothing.
    copies = F.expr("""
        if(size = 0, 0L, quota div source_size + if(
            2 * (start + offset) + size <= 2 * (quota % source_size) or start + offset = 0 and quota between 1 and source_size - 1, 1, 0))
    """)
    return placed.select("doc", "size", "source_size", "target", taken.alias("taken"), copies.alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[int], seed: int = 1) -> DataFrame:
    """What the mix takes of each document: doc_id, source, size, source_size, target, taken."""
    taken = take_words(docs.select("doc_id", "source", "text"), weights, seed=seed)
    return taken.select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: Sequence[int], seed: int = 1) -> DataFrame:
    """The mix in whole documents, with the columns of `docs`: each comes as often as the mix has it."""
    taken = take_words(docs, weights, seed=seed).where("copies > 0")
    copies = taken.select("doc", F.explode(F.expr("sequence(1L, copies)")))
    return copies.select("doc.*")
