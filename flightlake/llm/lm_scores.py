"""Language-model scores of documents, by cross-entropy difference.

Two models of word pairs, one of target texts and one of all texts, are counted
from the whole corpus. A pair's estimate is smoothed by the word's own, and that
by the word's spelling, a model of character pairs; so any word in any script has
a probability. Both models are matched: one open vocabulary, one order, and counts
brought to one total before smoothing. A document's score is the mean difference of
the two losses per token; the lower, the more it reads like the target. A document's
own words are left out of the counts that score it, so that target documents have no
advantage over equal ones.

Texts are dealt into blocks. A block asks for the counts of its distinct grams in
packed messages, one for each slot of the count tables; so a frequent gram is asked
for once per block, and neither table has to fit in one place.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.near_duplicates import STEP, mixed

# Bytes of text in a block, on average.
BLOCK = 1 << 22
# Tokens scored at once.
TOKENS = 1 << 17
# Weight of the shorter history, in words or characters seen.
SMOOTHING = 4.0
# Every code point is equally likely to a model that has seen none.
CODE_POINTS = 0x110000
# Names of the empty history of words and of characters.
NO_WORD, NO_CHARACTER = np.uint64(1), np.uint64(2)


def pack(counts: np.ndarray) -> bytes:
    """Counts by byte place, so that their leading zeros compress."""
    return np.ascontiguousarray(counts, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def pack_names(names: np.ndarray) -> bytes:
    """Sorted 64-bit names by their differences, which are smaller."""
    return pack(np.diff(names, prepend=np.uint64(0)).view(np.int64))


def unpack_names(raw: bytes) -> np.ndarray:
    return np.cumsum(unpack(raw).view(np.uint64), dtype=np.uint64)


def within_text(owner: np.ndarray, kind: np.ndarray, n: int) -> np.ndarray:
    """For each token, how many of its text are of the same kind, of n kinds."""
    at = pa.array(owner * n + kind).dictionary_encode().indices.to_numpy()
    return np.bincount(at)[at].astype(np.int32)


def smoothed(counts: np.ndarray, history: np.ndarray, shorter: np.ndarray | float) -> np.ndarray:
    """Logarithms of the estimates by `counts` after a history, given those after a shorter one."""
    with np.errstate(divide="ignore"):
        return np.logaddexp2(np.log2(counts), np.log2(SMOOTHING) + shorter) - np.log2(history + SMOOTHING)


class Chain:
    """Sequences of symbols in one array, each closed by the same last symbol, and their grams.

    `names` has a 64-bit name per distinct symbol, `at` the place in it of each symbol."""

    def __init__(self, names: np.ndarray, at: np.ndarray, nothing: np.uint64) -> None:
        self.at = at
        pairs = pa.array(np.append(at[-1:], at[:-1]) * len(names) + at).dictionary_encode()
        self.pair = pairs.indices.to_numpy()
        self.before, self.last = np.divmod(pairs.dictionary.to_numpy(), len(names))
        self.sizes = len(names), len(self.last)
        self.grams = np.concatenate([names, mixed(names[self.before] * np.uint64(STEP) + names[self.last]), [nothing]])

    def count(self, weight: np.ndarray) -> np.ndarray:
        """Counts of `grams`, with a weight per symbol."""
        singles, pairs = (np.bincount(at, weight, n) for at, n in zip((self.at, self.pair), self.sizes))
        return np.concatenate([singles, pairs, [weight.sum()]])

    def estimates(self, counts: np.ndarray, shorter: np.ndarray | float) -> np.ndarray:
        """The logarithm of each symbol's estimate; `shorter` is that of each distinct one without any count."""
        single, pair, total = np.split(counts, np.cumsum(self.sizes))
        return smoothed(pair, single[self.before], smoothed(single, total, shorter)[self.last])[self.pair]


class Block:
    """The words and characters of some texts, and their grams in order.

    A text ends with an empty word, and a word with an empty character."""

    def __init__(self, rows: pa.Table) -> None:
        marks = rows.filter(rows["is_mark"])["doc_id"]
        self.docs = rows.filter(pc.invert(rows["is_mark"])).select(["doc_id", "text"])
        n = len(self.docs)
        lists = pc.ascii_split_whitespace(pc.fill_null(self.docs["text"], "")).combine_chunks()
        owner, flat = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
        some = pc.not_equal(flat, "")
        owner, coded = owner[some.to_numpy(zero_copy_only=False)], flat.filter(some).dictionary_encode()
        words = [*coded.dictionary.to_pylist(), ""]
        ends = np.cumsum(np.bincount(owner, minlength=n))
        self.owner = np.insert(owner, ends, np.arange(n))
        names = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
        self.words = Chain(names, np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(words) - 1), NO_WORD)

        lengths = np.array([len(word) for word in words])
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) + np.uint32(1)
        coded = pa.array(np.insert(points, np.cumsum(lengths), 0)).dictionary_encode()
        names = mixed(coded.dictionary.to_numpy().astype(np.uint64) + np.uint64(STEP))
        self.characters = Chain(names, coded.indices.to_numpy().astype(np.int64), NO_CHARACTER)
        self.speller = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)

        self.is_target = pc.is_in(self.docs["doc_id"], value_set=marks.combine_chunks()).to_numpy()
        grams = np.concatenate([self.words.grams, self.characters.grams])
        self.order = np.argsort(grams)
        self.grams = grams[self.order]
        self.counts = []
        for weight in (self.is_target[self.owner].astype(np.int64), np.ones(len(self.owner), np.int64)):
            spelled = np.bincount(self.words.at, weight, len(words))[self.speller]
            self.counts.append(np.concatenate([self.words.count(weight), self.characters.count(spelled)])[self.order].astype(np.int64))

    @cached_property
    def own(self) -> tuple[np.ndarray, ...]:
        """For each token, how often its text has it, the pair with the token before, and that token; and the text's length."""
        words, (n_words, n_pairs) = self.words, self.words.sizes
        kinds = (words.at, n_words), (words.pair, n_pairs), (words.before[words.pair], n_words)
        return *(within_text(self.owner, kind, n) for kind, n in kinds), np.bincount(self.owner)[self.owner].astype(np.int32)

    def losses(self, counts: np.ndarray, total: int, counted: np.ndarray) -> np.ndarray:
        """Bits per token of each text, by a model's counts of `grams`, brought to `total` words.

        `counted` tells which texts are in the counts; their own words are taken out."""
        placed = np.empty(len(counts))
        placed[self.order] = counts
        words, characters = np.split(placed, [len(self.words.grams)])
        scale = total / max(1, words[-1])
        spelling = np.bincount(self.speller, self.characters.estimates(characters * scale, -np.log2(CODE_POINTS)))
        single, pair, everything = np.split(words, np.cumsum(self.words.sizes))
        bits = np.empty(len(self.owner))
        for start in range(0, len(bits), TOKENS):
            part = slice(start, start + TOKENS)
            word, couple, mine = self.words.at[part], self.words.pair[part], counted[self.owner[part]]
            own_word, own_couple, own_before, length = (own[part] * mine for own in self.own)
            alone = smoothed((single[word] - own_word) * scale, (everything - length) * scale, spelling[word])
            bits[part] = smoothed((pair[couple] - own_couple) * scale, (single[self.words.before[couple]] - own_before) * scale, alone)
        return -np.bincount(self.owner, bits) / np.bincount(self.owner)


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Every document's score: doc_id, n_tokens, target_loss and corpus_loss (bits
    per token), and score, their difference.

    Tokens are words and the text's end. `targets` lists the doc_id of target
    documents. Both models are counted from all texts; the words of the document
    itself are taken out before it is scored, while those of a copy of it stay. The
    models of spelling keep all. Rows that repeat a doc_id are documents of their own. A null or
    empty text has one token, its end. Without targets the target model finds all
    characters equally likely."""
    texts = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text", "false as is_mark")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK
    marks = targets.where("doc_id is not null").selectExpr("cast(doc_id as bigint) as doc_id", "cast(null as string) as text", "true as is_mark").distinct()
    block = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(n_blocks))
    rows = texts.unionByName(marks).withColumn("block", block)
    edges = np.array([k * 2**64 // n_blocks for k in range(1, n_blocks)], np.uint64)

    def ask(rows: pa.Table) -> pa.Table:
        """A block's grams and own counts, for each slot."""
        own = Block(rows)
        bounds = [0, *np.searchsorted(own.grams, edges).tolist(), len(own.grams)]
        asked = [(k, i, j) for k, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]
        return pa.table({
            "slot": pa.array([k for k, _, _ in asked], pa.int64()),
            "block": pa.array([rows["block"][0].as_py()] * len(asked), pa.int64()),
            "grams": pa.array([pack_names(own.grams[i:j]) for _, i, j in asked], pa.binary()),
            "target": pa.array([pack(own.counts[0][i:j]) for _, i, j in asked], pa.binary()),
            "all": pa.array([pack(own.counts[1][i:j]) for _, i, j in asked], pa.binary()),
        })

    def answer(asked: pa.Table) -> pa.Table:
        """The whole corpus's counts of the grams that each block asked for, in their order."""
        grams = [unpack_names(raw) for raw in asked["grams"].to_pylist()]
        at, ends = np.unique(np.concatenate(grams), return_inverse=True)[1], np.cumsum([len(x) for x in grams])[:-1]
        found = {"block": asked["block"], "slot": asked["slot"]}
        for name in ("target", "all"):
            summed = np.bincount(at, np.concatenate([unpack(raw) for raw in asked[name].to_pylist()])).astype(np.int64)
            found[name] = pa.array([pack(part) for part in np.split(summed[at], ends)], pa.binary())
        return pa.table(found)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own, answers = Block(rows), answers.sort_by("slot")
        counts = [np.concatenate([unpack(raw) for raw in answers[name].to_pylist()]) for name in ("target", "all")]
        target, everything = (int(x[np.searchsorted(own.grams, NO_WORD)]) for x in counts)
        total, all_texts = min(target or everything, everything), np.ones(len(own.docs), bool)
        means = [own.losses(x, total, counted) for x, counted in zip(counts, (own.is_target, all_texts))]
        return pa.table({
            "doc_id": own.docs["doc_id"], "n_tokens": np.bincount(own.owner),
            "target_loss": means[0], "corpus_loss": means[1], "score": means[0] - means[1],
        })

    asked = rows.groupBy("block").applyInArrow(ask, "slot bigint, block bigint, grams binary, target binary, all binary")
    answers = asked.groupBy("slot").applyInArrow(answer, "block bigint, slot bigint, target binary, all binary")
    scores = "doc_id bigint, n_tokens bigint, target_loss double, corpus_loss double, score double"
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, scores)
