"""How far the sources of a corpus differ in their words.

An audit compares the term distributions of all sources of a language, and names
the terms that a source uses more than its language does.

The term counts come from a single-pass index. Each task counts terms in memory
until a block is full and spills it as runs, sorted by term and dealt by hash into
shards. The runs of a shard are merged into the posting list of each term: the
sources that hold it and how often. Most terms are absent from most sources, so a
pair of sources starts from the divergence it would have without any term, and
posting lists only correct it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flightlake.session import materialize

# A term of fewer documents of its language says nothing about a source.
MIN_DOCS = 3
TOP_TERMS = 200
# Estimates are in billionths.
UNIT = 1_000_000_000
# Bytes of text that a task counts before it spills their terms.
BLOCK_BYTES = 1 << 24
# Bytes of text per shard of the index, on average.
SHARD_BYTES = 1 << 24
# Pairs of postings compared at once.
PAIR_BLOCK = 1 << 19

# Lower-case letters and all bytes of other characters stay, A to Z are lowered.
KEPT = {*b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
TERM_BYTES = bytes(b if b in KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

# A run: its terms, and for each the place of its language and source in their lists.
RUN = pa.schema({
    "shard": pa.int64(), "langs": pa.list_(pa.string()), "sources": pa.list_(pa.string()), "terms": pa.binary(),
    "owners": pa.list_(pa.int32()), "counts": pa.list_(pa.int64()), "docs": pa.list_(pa.int64()),
})
POSTINGS = "lang string, term string, sources array<string>, counts array<bigint>"


def block_runs(texts: list[bytes], owners: list[tuple[str, str]], shards: int) -> pa.RecordBatch:
    """The term counts of a block of texts, each of one language and source.

    One run per shard, sorted by term, language and source."""
    lists = pc.ascii_split_whitespace(pa.array([text.translate(TERM_BYTES) for text in texts], pa.binary()).cast(pa.string()))
    doc, words = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
    some = pc.not_equal(words, "")
    doc, coded = doc[some.to_numpy(zero_copy_only=False)], words.filter(some).dictionary_encode()
    by_name = pc.sort_indices(coded.dictionary).to_numpy()
    terms = coded.dictionary.take(pa.array(by_name)).cast(pa.binary()).to_pylist()
    place = np.empty(len(terms), np.int64)
    place[by_name] = np.arange(len(terms))
    groups = sorted(set(owners))
    number = {group: k for k, group in enumerate(groups)}
    owner = np.array([number[group] for group in owners], np.int64)

    # Occurrences per document and term, then per term and group.
    in_doc, n = np.unique(doc * len(terms) + place[coded.indices.to_numpy()], return_counts=True)
    doc, term = np.divmod(in_doc, max(1, len(terms)))
    posting, at = np.unique(term * len(groups) + owner[doc], return_inverse=True)
    counts = np.bincount(at, n, len(posting)).astype(np.int64)
    docs = np.bincount(at, minlength=len(posting))
    term, group = np.divmod(posting, len(groups))
    shard = np.fromiter(map(crc32, terms), np.int64, len(terms))[term] % shards
    found = []
    order = np.argsort(shard, kind="stable")
    for mine in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
        present, own = np.unique(group[mine], return_inverse=True)
        langs, sources = zip(*(groups[k] for k in present))
        found.append({
            "shard": shard[mine[0]], "langs": langs, "sources": sources, "terms": b" ".join([terms[k] for k in term[mine]]),
            "owners": own, "counts": counts[mine], "docs": docs[mine],
        })
    return pa.RecordBatch.from_pylist(found, RUN)


def merge_runs(runs: pa.Table) -> pa.Table:
    """The posting lists of a shard's terms that enough documents hold."""

    def entries(i: int) -> Iterator[tuple]:
        own = runs["owners"][i].values.to_numpy()
        langs, sources = (np.array(runs[name][i].as_py(), object)[own].tolist() for name in ("langs", "sources"))
        counts, docs = (runs[name][i].values.to_numpy().tolist() for name in ("counts", "docs"))
        return zip(runs["terms"][i].as_py().split(), langs, sources, counts, docs)

    found = {"lang": [], "term": [], "sources": [], "counts": []}
    merged = heapq.merge(*map(entries, range(len(runs))))
    for (term, lang), same in groupby(merged, itemgetter(0, 1)):
        same = list(same)
        if sum(map(itemgetter(4), same)) < MIN_DOCS:
            continue
        counts = defaultdict(int)
        for _, _, source, n, _ in same:
            counts[source] += n
        found["lang"].append(lang)
        found["term"].append(term.decode())
        found["sources"].append(list(counts))
        found["counts"].append(list(counts.values()))
    types = pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())
    return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(found.items(), types)})


def named(docs: DataFrame) -> DataFrame:
    """lang, source and text, none of them null."""
    return docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))


def term_index(docs: DataFrame, block: int) -> DataFrame:
    """Posting lists (lang, term, sources, counts) of the terms in at least 3 documents of a language."""
    texts = named(docs).withColumn("text", F.col("text").cast("binary"))
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, owners, size = [], [], 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                held.append(text.as_py())
                owners.append((lang, source))
                size += len(held[-1])
                if size >= block:
                    yield block_runs(held, owners, shards)
                    held, owners, size = [], [], 0
        yield block_runs(held, owners, shards)

    return texts.mapInArrow(spill, from_arrow_schema(RUN)).groupBy("shard").applyInArrow(merge_runs, POSTINGS)


def estimate(count: Column, n: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths; decimals keep the product exact."""
    share = F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"), F.greatest(n + terms, F.lit(1)).cast("decimal(19,0)"))
    return share + 1


def divergence(p, q):
    """A term's part of the chi-square distance between two estimates, as whole billionths."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), q)
    return (p - q) * (p - q) // q


def pair_corrections(index: DataFrame, groups: dict[str, dict[str, tuple[int, int]]]) -> DataFrame:
    """What terms that both sources of a pair hold add to the sum of what either count gives alone.

    `groups` has each source's number of term occurrences, and its estimate of an absent term."""

    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                lists = batch.filter(pc.equal(batch["lang"], lang))
                yield from compare(lang, lists["sources"], lists["counts"])

    def compare(lang: str, sources: pa.ListArray, counts: pa.ListArray) -> Iterator[pa.RecordBatch]:
        names = list(groups[lang])
        totals, absent = np.array(list(groups[lang].values()), np.int64).T
        source = pc.index_in(pc.list_flatten(sources), value_set=pa.array(names)).to_numpy().astype(np.int64)
        count = pc.list_flatten(counts).to_numpy()
        kinds, kind = np.unique(np.stack([source, count]), axis=1, return_inverse=True)
        p = np.array([1 + UNIT * (n + 1) // int(totals[s]) for s, n in kinds.T.tolist()], np.int64)[kind.ravel()]
        sizes = pc.list_value_length(sources).to_numpy()
        size, start = np.repeat(sizes, sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Each posting meets all of its own list, in blocks of postings with a bounded number of pairs.
        block = np.cumsum(size) // PAIR_BLOCK
        for mine in np.split(np.arange(len(size)), np.flatnonzero(np.diff(block)) + 1):
            n = size[mine]
            i = np.repeat(mine, n)
            j = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + start[i]
            i, j = i[i != j], j[i != j]
            a, b = source[i], source[j]
            both = divergence(p[i], p[j]) - divergence(p[i], absent[b]) - divergence(absent[a], p[j]) + divergence(absent[a], absent[b])
            pairs, at = np.unique(a * len(names) + b, return_inverse=True)
            value = np.zeros(len(pairs), np.int64)
            np.add.at(value, at, both)
            yield pa.record_batch({
                "lang": pa.array([lang] * len(pairs), pa.string()),
                "source": pa.array([names[k] for k in pairs // len(names)], pa.string()),
                "item": pa.array([names[k] for k in pairs % len(names)], pa.string()),
                "value": value,
            })

    return index.select("lang", "sources", "counts").mapInArrow(corrections, "lang string, source string, item string, value bigint")


def audit_sources(docs: DataFrame, top_terms: int = TOP_TERMS, block: int = BLOCK_BYTES) -> DataFrame:
    """Each source against the others of its language, and the terms it uses more than the language does.

    Returns lang, source, part, item, value and rank. Part `pair` has a row for each
    other source of the language, part `term` the `top_terms` terms that stand out.
    Null texts, languages and sources count as empty ones; sources without any term
    are compared as well. Repeated rows are documents of their own. Other columns
    have no effect, and an empty table gives no rows.

    The result has a row for each pair of sources of a language, so their list is
    far smaller than it; that list goes to every task.
    """
    index = materialize(term_index(docs, block))
    postings = index.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y).alias("in_lang"), F.inline(F.arrays_zip("sources", "counts")))
    postings = postings.withColumnsRenamed({"sources": "source", "counts": "count"})
    n_terms = index.groupBy("lang").agg(F.count("*").alias("terms"))
    n_counts = postings.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    none = F.lit(0).cast("long")
    groups = materialize(
        named(docs).select("lang", "source").distinct()
        .join(n_counts, ["lang", "source"], "left").join(n_terms, "lang", "left")
        .select("lang", "source", F.coalesce("n", none).alias("n"), F.coalesce("terms", none).alias("terms"))
        .withColumn("absent", estimate(none, F.col("n"), F.col("terms")))
        .withColumn("lang_n", F.sum("n").over(Window.partitionBy("lang")))
    )
    known = defaultdict(dict)
    for row in groups.collect():
        known[row.lang][row.source] = (max(1, row.n + row.terms), row.absent)

    postings = postings.join(groups, ["lang", "source"]).withColumn("p", estimate(F.col("count"), F.col("n"), F.col("terms")))
    in_lang = estimate(F.col("in_lang"), F.col("lang_n"), F.col("terms"))
    terms = postings.withColumn("q", in_lang).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    without = groups.join(others, "lang").where("source <> item").select("lang", "source", "item", (F.col("terms") * divergence(F.col("absent"), F.col("other"))).alias("value"))
    p, absent, other = F.col("p"), F.col("absent"), F.col("other")
    alone = (
        postings.groupBy("lang", "source", "p", "absent").agg(F.count("*").alias("same"))
        .join(others, "lang").where("source <> item")
        .select("lang", F.inline(F.array(
            F.struct("source", "item", (F.col("same") * (divergence(p, other) - divergence(absent, other))).alias("value")),
            F.struct(F.col("item").alias("source"), F.col("source").alias("item"), (F.col("same") * (divergence(other, p) - divergence(other, absent))).alias("value")),
        )))
    )
    pairs = (
        without.unionByName(alone).unionByName(pair_corrections(index, dict(known)))
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(terms)
