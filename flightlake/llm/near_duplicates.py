"""Near duplicates: documents linked by the Jaccard similarity of their shingles.

An exact set-similarity join with token-combination prefixes. Two similar sets
differ in few tokens, so any prefix that is longer than that holds a common
token. Rare tokens index a set alone; frequent ones, which many unlike sets
share, only in pairs, for which the prefix is extended. Sets that meet in the
index are then compared in full.

What makes it hold at any size:
- equal sets are one set;
- sets whose prefix shares too little with any other set leave early;
- no bucket of the index is expanded into pairs at first: each of its sets is
  compared with one hub, and only sets that are still apart go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.bpe import groups
from flightlake.llm.store import Store

SHINGLE = 5
# Similarity from which two sets are linked, in hundredths.
SIMILAR = 75
# A token in more than this share of the compared sets, and in more than FEW, is
# frequent. There are at most (mean set size) / FREQUENT such tokens, however many
# sets there are.
FREQUENT, FEW = 0.0001, 4
# Tokens are counted in so many parts, one after the other, so that the disk holds
# the shuffle of one part only. A power of two.
PARTS = 4

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE = np.array([xxhash.xxh64_intdigest(bytes([b]), seed=1) | 1 for b in range(256)], np.uint64)
STEP, UNSTEP = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A-Z count as a-z. With fewer than five words, the whole sequence is one
    shingle; without words there is none."""
    encoded = [text.encode().lower() for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    ends = np.cumsum([len(text) + 1 for text in encoded])
    space = SPACE[data]
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    stops = np.flatnonzero(space & np.append(False, ~space[:-1]))
    # A word's hash is a polynomial in its bytes, from sums over the whole array.
    sums = np.append(np.uint64(0), np.cumsum(BYTE[data] * powers(STEP, len(data)), dtype=np.uint64))
    words = mixed((sums[stops] - sums[starts]) * powers(UNSTEP, len(data))[starts])
    # Each text's words are followed by SHINGLE - 1 blanks, which end a short sequence.
    counts = np.diff(np.append(0, np.searchsorted(starts, ends)))
    first = np.cumsum(counts) - counts
    row = np.zeros(len(words) + (SHINGLE - 1) * len(texts), np.uint64)
    row[np.arange(len(words)) + np.repeat((SHINGLE - 1) * np.arange(len(texts)), counts)] = words
    shingles = np.zeros(max(0, len(row) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        shingles = mixed(shingles * np.uint64(STEP) + row[k : k + len(shingles)] + np.uint64(k))
    first = first + (SHINGLE - 1) * np.arange(len(texts))
    sizes = np.where(counts > 0, np.maximum(1, counts - SHINGLE + 1), 0)
    return [np.unique(shingles[i : i + n]) for i, n in zip(first.tolist(), sizes.tolist())]


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit name per set, the same for equal sets."""
    return np.array([xxhash.xxh3_64_intdigest(own.tobytes(), seed=len(own)) for own in sets], np.uint64).view(np.int64)


def differing(n: np.ndarray | int) -> np.ndarray | int:
    """Tokens of a set of n that a similar set may lack."""
    return n - -(-SIMILAR * n // 100)


def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for part in groups(batch, "text"):
            sets = shingle_sets(pc.fill_null(part["text"], "").to_pylist())
            yield part, sets, set_ids(sets)


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles and set_id of each text."""
    for part, sets, ids in read_sets(batches):
        sizes = np.array([len(own) for own in sets], np.int64)
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), pa.array(ids)], ["doc_id", "n_shingles", "set_id"])


def prefix_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's prefix in hash order, a sixteenth of the set longer than it need
    be: rows (token, set_id, shared).

    Tokens that sets of one group of texts share are sent once, without a set;
    the sets get a row that says how many of theirs are shared already."""
    for _, sets, ids in read_sets(batches):
        ids, where = np.unique(ids, return_index=True)
        sets = [sets[i] for i in where]
        prefixes = [own[: differing(len(own)) + -(-len(own) // 16)] for own in sets]
        tokens = np.concatenate([np.empty(0, np.uint64), *prefixes])
        owner = np.repeat(np.arange(len(sets)), [len(own) for own in prefixes])
        tokens, first, of, copies = np.unique(tokens, return_index=True, return_inverse=True, return_counts=True)
        alone = copies == 1
        credit = np.bincount(owner[~alone[of]], minlength=len(sets))
        some = np.flatnonzero(credit)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([tokens.view(np.int64), ids[some]])),
                pa.array(np.concatenate([ids[owner[first]], ids[some]]), mask=np.append(~alone, np.zeros(len(some), bool))),
                pa.array(np.append(np.zeros(len(tokens), np.int32), credit[some].astype(np.int32))),
            ],
            ["token", "set_id", "shared"],
        )


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """set_id and tokens of each text."""
    for _, sets, ids in read_sets(batches):
        ends = np.cumsum([0, *map(len, sets)])
        tokens = pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens)], ["set_id", "tokens"])


def often_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens that are frequent in one batch of sets, with their number there. A
    token that is frequent over all sets is so in some batch."""
    for batch in batches:
        tokens, n = np.unique(batch["tokens"].flatten().to_numpy(), return_counts=True)
        often = n >= max(2, FREQUENT * len(batch))
        yield pa.RecordBatch.from_arrays([pa.array(tokens[often]), pa.array(n[often])], ["token", "n"])


def among(tokens: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which tokens are in the sorted array `some`."""
    if not len(some):
        return np.zeros(len(tokens), bool)
    return some[np.minimum(np.searchsorted(some, tokens), len(some) - 1)] == tokens


def signatures(own: np.ndarray, often: np.ndarray) -> np.ndarray:
    """The index entries of a set: such that similar sets have one in common.
    `often` tells which of its tokens are frequent.

    In the order "rare, then frequent, each by hash", a prefix is taken in which
    a similar set can't lack all entries. Rare tokens are entries themselves.
    Frequent ones fall into classes by hash, and each two of a class are an
    entry; a class with n tokens is exhausted when n - 1 of them are lacking. The
    number of classes goes by the size of the larger set of a pair, so that
    a set has few entries at any size, under one or two such sizes."""
    need = differing(len(own)) + 1
    rare, common = own[~often], own[often]
    if len(rare) >= need:
        return rare[:need]
    found = [rare]
    for size in {len(own).bit_length(), (len(own) * 100 // SIMILAR).bit_length()}:
        classes = common % np.uint64(max(1, 2**size // 8))
        order = np.argsort(classes, kind="stable")
        repeated = np.zeros(len(common), bool)  # not the first of its class
        repeated[order[1:]] = classes[order[1:]] == classes[order[:-1]]
        taken = int(np.searchsorted(np.cumsum(repeated), need - len(rare))) + 1
        order = order[order < taken]
        tokens, kinds = common[order], classes[order]
        for gap in range(1, len(tokens)):
            same = kinds[gap:] == kinds[:-gap]
            if not same.any():
                break
            found.append(mixed(tokens[gap:][same] * np.uint64(STEP) + mixed(tokens[:-gap][same]) + np.uint64(size)))
    return np.concatenate(found)


def index_sets(sets: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The entries (entry, set_id) of all sets."""
    sent = sets.sparkSession.sparkContext.broadcast(np.sort(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"].flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(pc.list_value_length(batch["tokens"]).to_numpy())[:-1]
            often = among(tokens, sent.value)
            entries = [signatures(*own) for own in zip(np.split(tokens, ends), np.split(often, ends))]
            ids = np.repeat(batch["set_id"].to_numpy(), [len(own) for own in entries])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64)), pa.array(ids)], ["entry", "set_id"])

    return sets.mapInArrow(run, "entry bigint, set_id bigint")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    own = pairs.where("a <> b").join(sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("a_tokens")), "a")
    both = own.join(sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("b_tokens")), "b")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    union = F.size("a_tokens") + F.size("b_tokens") - common
    return both.where(100 * common >= SIMILAR * union).select("a", "b").distinct()


def maybe_similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that 16 bits of each token don't rule out, which are a quarter
    to move. Tokens that fall together within a set count as common."""
    short = F.array_distinct(F.transform("tokens", lambda t: (t.bitwiseAND(2**16 - 1) - 2**15).cast("smallint")))
    sizes = sets.select("set_id", F.size("tokens").alias("n"), short.alias("short"))
    own = pairs.where("a <> b").join(sizes.toDF("a", "a_n", "a_short"), "a").join(sizes.toDF("b", "b_n", "b_short"), "b")
    most = F.size(F.array_intersect("a_short", "b_short")) + F.col("a_n") - F.size("a_short")
    return own.where(100 * most >= SIMILAR * (F.col("a_n") + F.col("b_n") - most)).select("a", "b")


def components(links: DataFrame, store: Store) -> DataFrame:
    """(node, component) of all nodes of links (a, b), a component being named by
    its least node. Each step moves every node to its least neighbour and keeps
    the links between different ones, so links get fewer until none is left."""
    steps = []
    while not links.isEmpty():
        both = store.keep(links.union(links.select("b", "a")).distinct())
        moves = store.keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        to_a, to_b = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        links = store.keep(both.join(to_a, "a").join(to_b, "b").where("to_a < to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
        steps.append(moves.toDF("node", "component"))
    if not steps:
        return links.toDF("node", "component")
    found = steps.pop()
    while steps:
        later = found.toDF("component", "last")
        found = steps.pop().join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return store.keep(found)


def promising(apart: DataFrame, sets: DataFrame, store: Store) -> DataFrame:
    """The entries (entry, set_id, component) of sets that may be similar to one of
    another component, with the set's size n and `common`, how many of its tokens
    the sets of other components have. No set has more in common with one of them
    than with all, and most are out by that alone."""
    scratch, counts = Store(sets), []
    placed = scratch.keep(scratch.keep(apart.select("set_id", "component").distinct()).join(sets, "set_id"))
    for part in range(PARTS):
        some = F.filter("tokens", lambda token: token.bitwiseAND(PARTS - 1) == part)
        tokens = placed.select("set_id", "component", F.explode(some).alias("token"))
        met = tokens.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        common = tokens.select("set_id", "token").join(scratch.keep(met.select("token")), "token")
        counts.append(scratch.keep(common.groupBy("set_id").agg(F.count("*").alias("common"))))
    common = reduce(DataFrame.union, counts).groupBy("set_id").agg(F.sum("common").alias("common"))
    common = common.join(placed.select("set_id", F.size("tokens").alias("n")), "set_id").where(100 * F.col("common") >= SIMILAR * F.col("n"))
    found = store.keep(apart.select("entry", "set_id", "component").join(common, "set_id"))
    scratch.clear()
    return found


def pairs_beyond_least(apart: DataFrame, sets: DataFrame, store: Store) -> DataFrame:
    """The pairs (a, b) of different components that share an entry and may be similar.

    Each bucket is extended by a second token, one that its least set lacks. Say
    that a and b are similar, a and the least set are not. As b is no smaller than
    the least set, a has more in common with b than with the least set, so a and b
    share a token outside it: at least `lack` of them, the number by which a misses
    being similar to the least set. Of near copies that differ in places of
    their own, hardly any meet again."""
    least = F.min(F.struct("n", "set_id", "component")).alias("least")
    least = apart.groupBy("entry").agg(least).select("entry", F.col("least.set_id").alias("hub"), F.col("least.component").alias("hub_component"))
    met = store.keep(apart.join(least, "entry").where("set_id <> hub").select("hub", "hub_component", "set_id", "component", "common").distinct())
    own = met.where("set_id <> hub").join(sets.select(F.col("set_id").alias("hub"), F.col("tokens").alias("hub_tokens")), "hub").join(sets, "set_id")
    own = own.withColumn("n", F.size("tokens")).withColumn("outside", F.array_except("tokens", "hub_tokens"))
    own = own.withColumn("inside", F.col("n") - F.size("outside"))
    needed = F.ceil(SIMILAR * (F.col("n") + F.size("hub_tokens")) / (100 + SIMILAR)).cast("int")
    # No set of another component has more in common with a set than all of them have.
    own = own.where(needed <= F.col("common")).withColumn("lack", F.greatest(needed - F.col("inside"), F.lit(0)))
    own = store.keep(own.drop("tokens", "hub_tokens", "common"))
    with_least = own.where("lack = 0 and component <> hub_component").select(F.col("hub").alias("a"), F.col("set_id").alias("b"))

    tokens = own.select("hub", "set_id", "component", "n", "inside", "lack", F.explode("outside").alias("token"))
    shared = tokens.groupBy("hub", "token").agg(F.count("*").alias("held"), F.min("component").alias("x"), F.max("component").alias("y"), F.max("lack").alias("most"))
    shared = store.keep(shared.where("x <> y and most > 0").select("hub", "token", "held"))
    rest = tokens.join(shared, ["hub", "token"]).groupBy("hub", "set_id", "component", "n", "inside", "lack")
    rest = rest.agg(F.sort_array(F.collect_list(F.struct("held", "token"))).alias("tokens"))
    # Of so many tokens in common, one is among each set's rarest.
    spare = F.greatest("lack", F.lit(1)) - 1
    prefix = F.slice("tokens", F.lit(1), F.greatest(F.size("tokens") - spare, F.lit(0)))
    rest = rest.select("*", F.posexplode(prefix).alias("place", "entry")).withColumn("left", F.size("tokens") - F.col("place"))
    rest = store.keep(rest.withColumn("token", F.col("entry.token")).drop("tokens", "entry", "place"))
    a, b = (rest.select("hub", "token", *[F.col(c).alias(f"{x}_{c}") for c in ("set_id", "component", "n", "inside", "lack", "left")]) for x in "ab")
    # The first token in common leaves room for no more than those that are left.
    most = F.least("a_inside", "b_inside") + F.least("a_left", "b_left")
    may_be = (F.greatest("a_lack", "b_lack") > 0) & (100 * most >= SIMILAR * (F.col("a_n") + F.col("b_n") - most))
    pairs = a.join(b, ["hub", "token"]).where((F.col("a_component") < F.col("b_component")) & may_be)
    return with_least.union(pairs.select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"))).distinct()


def link_sets(index: DataFrame, sets: DataFrame, store: Store) -> DataFrame:
    """(node, component) of all sets that are similar to another.

    First the sets of each bucket are compared with any one of them. Where some are
    still apart, they are compared with the one that has most in common with all;
    near copies of one text are mostly linked by then. Sets that are apart even so
    are paired only where they share a second token besides, and may be similar by
    their counts."""
    links = store.keep(index.sparkSession.createDataFrame([], "a bigint, b bigint"))
    found = components(links, store)

    def place(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The entries with their set's component, and the hub of each bucket that
        has several components: the set that comes first by `rank`."""
        placed = entries.join(found.toDF("set_id", "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        first = F.min(F.struct("rank", "set_id", "component")).alias("hub")
        hubs = placed.groupBy("entry").agg(first, F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        return placed, store.keep(hubs.select("entry", F.col("hub.set_id").alias("hub"), F.col("hub.component").alias("hub_component")))

    def add(pairs: DataFrame) -> None:
        nonlocal links, found
        likely = store.keep(maybe_similar(store.keep(pairs.distinct()), sets))
        new = store.keep(similar(likely, sets))
        if not new.isEmpty():
            links = links.union(new)
            found = components(links, store)

    def add_hubs(placed: DataFrame, hubs: DataFrame) -> None:
        add(placed.join(hubs, "entry").where("component <> hub_component").select(F.col("hub").alias("a"), F.col("set_id").alias("b")))

    index = index.withColumn("rank", F.xxhash64("set_id"))
    add_hubs(*place(index))
    placed, hubs = place(index)
    able = promising(placed.join(hubs, "entry", "left_semi"), sets, store)
    able = able.drop("component").withColumn("rank", -F.col("common") / F.col("n"))
    add_hubs(*place(able))
    placed, hubs = place(able)
    apart = promising(placed.join(hubs, "entry", "left_semi"), sets, store)
    add(pairs_beyond_least(apart, sets, store))
    return found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's group: doc_id, n_shingles, and component_id, the smallest
    doc_id that links lead to, itself included.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is 0.75 or more. Texts without words, null ones included, are linked
    with nothing. Rows that repeat a doc_id are documents of their own; one
    without doc_id has the group of its text, or none. Words and sets are
    compared by 64-bit hashes."""
    results, store, scratch = (Store(docs) for _ in range(3))
    texts = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text")
    described = results.keep(texts.mapInArrow(describe_sets, "doc_id bigint, n_shingles bigint, set_id bigint"))
    distinct = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))

    # Which sets share enough of their prefix with others. A similar set has at least
    # three quarters of a set's size, and so much of the prefix's surplus.
    prefixes = texts.mapInArrow(prefix_tokens, "token bigint, set_id bigint, shared int")
    same = Window.partitionBy("token")
    met = F.max(F.col("set_id").isNull()).over(same) | (F.min("set_id").over(same) != F.max("set_id").over(same))
    shared = prefixes.withColumn("shared", F.when(F.col("shared") > 0, F.col("shared")).otherwise(met.cast("int")))
    shared = shared.where("shared > 0 and set_id is not null").groupBy("set_id").agg(F.sum("shared").alias("shared"))
    compared = store.keep(shared.join(distinct, "set_id")).where("shared >= greatest(1, floor(n * 3 / 64))")

    sets = texts.join(compared, "doc_id", "left_semi")
    sets = store.keep(sets.mapInArrow(whole_sets, "set_id bigint, tokens array<bigint>"))
    often = sets.mapInArrow(often_seen, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    often = often.where(F.col("n") > max(FEW, FREQUENT * sets.count())).select("token").toArrow()
    entries = scratch.keep(index_sets(sets, often["token"].to_numpy().view(np.uint64)))
    met_entries = entries.groupBy("entry").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y")).where("x <> y")
    index = store.keep(entries.join(scratch.keep(met_entries.select("entry")), "entry", "left_semi").select("set_id", "entry").distinct())
    scratch.clear()

    linked = link_sets(index, sets, store).toDF("set_id", "component")
    grouped = distinct.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = results.keep(grouped.join(least, "component").select("set_id", "component_id"))
    store.clear()
    return described.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
