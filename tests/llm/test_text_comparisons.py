"""Toxicity, resampling and source divergence on small tables, against brute force.

All texts here are made up for the tests; insults are mild words that only mark a class.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from flightlake.llm import divergence, lm_scores, queries, resampling, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, rank string, part string, toxic string, n string, weight string"


def brute_sample(docs, targets, percent, seed):
    """doc_id, n_features, weight, score and rank of each (doc_id, text), straight from the definition."""

    def runs(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10_000 for run in found]

    corpus, target = Counter(), Counter()
    for _, text in docs:
        corpus.update(runs(text)[1])
    for text in targets:
        target.update(runs(text)[1])
    s, t = corpus.total(), target.total()
    rows = []
    for doc_id, text in docs:
        n_words, found = runs(text)
        weight = sum(
            math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
            for b in found
        )
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words])
    drawable = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {id(r): k for k, r in enumerate(drawable[: percent * len(drawable) // 100], 1)}
    return [(*r[:4], drawn.get(id(r))) for r in rows]


def brute_audit(docs, top):
    """All rows of the audit of (text, lang, source), straight from the definition."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    rows = []
    for lang, seen in in_docs.items():
        kept = [term for term, n in seen.items() if n >= 3]
        groups = {source: found for (own, source), found in counts.items() if own == lang}

        def estimates(found):
            n = sum(found[term] for term in kept)
            return {term: 1 + 10**9 * (found[term] + 1) // (n + len(kept)) for term in kept}

        shares, q = {source: estimates(found) for source, found in groups.items()}, estimates(sum(groups.values(), Counter()))
        for source, p in shares.items():
            pairs = [(sum((p[t] - other[t]) ** 2 // other[t] for t in kept), item) for item, other in shares.items() if item != source]
            terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if groups[source][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(found, 1) if part == "pair" or k <= top]
    return sorted(rows)


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source) with odd rows among them."""
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 5))) for _ in range(120)]
    found = []
    for i in range(150):
        words = draw.choices(vocabulary[i % 3 * 20 :], k=draw.randint(1, 60))
        found.append((i, draw.choice([" ", ", ", "\n"]).join(words), ["en", "fr", None][i % 3], f"s{min(i % 7, 4)}"))
    odd = [None, "", " \n-- ", "Ab ab AB É É straße ① x1y2z3 " * 9, "\x00a\x7fb" * 30, "one", "w" * 5000]
    found += [(200 + i, text, "en", ["s0", None, "alone"][i % 3]) for i, text in enumerate(odd)]
    found += [found[3], found[3], (None, found[4][1], "fr", "s1"), (300, None, "empty", "a"), (301, "!", "empty", "b")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns, named like the operators' own."""
    return spark.createDataFrame([(*row, "a", "b", "c", "d", "e", "f") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def order(rows):
    return sorted(map(tuple, rows), key=lambda row: [(x is None, x) for x in row])


def test_sample_equals_its_definition(spark, rows, docs, empty):
    targets = [rows[7][1], rows[10][1], None, ""]
    table = spark.createDataFrame([(t, "x") for t in targets], "text string, doc_id string")
    wanted = brute_sample([row[:2] for row in rows], targets, 30, 42)
    found = resampling.resample(docs, table, 30).collect()
    assert order(found) == order(wanted)
    assert sum(row.rank is not None for row in found) > 20
    untargeted = brute_sample([row[:2] for row in rows], [], 5, 7)
    assert order(resampling.resample(docs, empty, 5, seed=7).collect()) == order(untargeted)
    assert resampling.resample(empty, table, 5).count() == 0


def test_sample_of_stored_tables_equals_its_definition(spark, odd_tables_dir):
    documents, benchmark = (queries.table(spark, odd_tables_dir, name) for name in ("documents", "benchmark"))
    wanted = brute_sample([tuple(r) for r in documents.select("doc_id", "text").collect()], [r.text for r in benchmark.collect()], 5, 42)
    assert order(queries.document_sample(spark, odd_tables_dir).collect()) == order(wanted)


def test_audit_equals_its_definition(rows, docs, empty):
    wanted = brute_audit([row[1:] for row in rows], 10)
    assert order(divergence.audit_sources(docs, top_terms=10).collect()) == wanted
    assert {row[2] for row in wanted} == {"pair", "term"}
    assert divergence.audit_sources(empty).count() == 0


def test_audit_is_the_same_in_many_small_blocks(rows, docs, monkeypatch):
    monkeypatch.setattr(divergence, "PAIR_BLOCK", 7)
    monkeypatch.setattr(divergence, "SHARD_BYTES", 500)
    assert order(divergence.audit_sources(docs, top_terms=10, block=50).collect()) == brute_audit([row[1:] for row in rows], 10)


def test_audit_of_stored_tables_equals_its_definition(spark, odd_tables_dir):
    documents = queries.table(spark, odd_tables_dir, "documents").select("text", "lang", "source")
    assert order(queries.source_divergence(spark, odd_tables_dir).collect()) == brute_audit([tuple(r) for r in documents.collect()], 200)


def test_toxicity_is_learned_from_characters(spark, empty):
    draw = random.Random(5)
    calm = ["".join(draw.choices("aeioumnrst", k=draw.randint(2, 7))) for _ in range(300)]
    rude = ["blockhead", "nitwit", "blockheads"]
    rows = []
    for i in range(900):
        words = draw.choices(calm, k=draw.randint(20, 200))
        if i % 6 == 0:
            for _ in range(1 + len(words) // 20):
                words.insert(draw.randrange(len(words)), draw.choice(rude))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    odd = [(1000, None), (1001, ""), (1002, "nitwit"), (1003, "x" * 100_000), (1004, "é🙂"), (1002, "nitwit"), (None, "a")]
    docs = spark.createDataFrame([(i, text, "1", "2") for i, text, _ in rows] + [(*row, "1", "2") for row in odd], "doc_id long, text string, toxic string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(1, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {row.doc_id: row for row in found}
    assert all(row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in found if row.doc_id is not None)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in found)
    held_out = [(by_id[i].predicted, toxic) for i, _, toxic in rows if by_id[i].held_out]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert by_id[1000].score == by_id[1001].score and by_id[1001].predicted == 0

    # Labels of held-out documents change nothing.
    turned = labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, 1 - toxic, toxic) as toxic")
    again = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, turned).collect()}
    assert all(abs(again[i] - row.score) < 1e-9 for i, row in by_id.items())

    unlabelled = toxicity.score_toxicity(docs, empty).collect()
    assert {(round(row.score, 6), row.predicted) for row in unlabelled} == {(0.1, 0)}
    assert toxicity.score_toxicity(empty, labels).count() == 0


def plain_scores(rows: list[tuple], targets: set) -> list[tuple]:
    """Both losses of each row by plain counts, its own words taken out."""
    texts = [[*re.findall(r"[^\x20\x09-\x0D]+", text or ""), ""] for _, text in rows]

    def smoothed(count, history, shorter):
        return (count + 4 * shorter) / (history + 4)

    def pairs(symbols):
        return zip(["", *symbols], symbols)

    def losses(members):
        words, couples, letters, letter_pairs = Counter(), Counter(), Counter(), Counter()
        for k in members:
            words.update(texts[k])
            couples.update(pairs(texts[k]))
            for word in texts[k]:
                letters.update([*word, ""])
                letter_pairs.update(pairs([*word, ""]))
        for k, text in enumerate(texts):
            own, own_couples = (Counter(text), Counter(pairs(text))) if k in members else (Counter(), Counter())
            n, scale = words.total() - own.total(), total / max(1, words.total())
            bits = 0
            for before, word in pairs(text):
                p = 1
                for a, b in pairs([*word, ""]):
                    single = smoothed(letters[b] * scale, letters.total() * scale, 1 / 0x110000)
                    p *= smoothed(letter_pairs[a, b] * scale, letters[a] * scale, single)
                p = smoothed((words[word] - own[word]) * scale, n * scale, p)
                p = smoothed((couples[before, word] - own_couples[before, word]) * scale, (words[before] - own[before]) * scale, p)
                bits -= math.log2(p)
            yield bits / len(text)

    marked = {k for k, (doc_id, _) in enumerate(rows) if doc_id in targets}
    everything = sum(map(len, texts))
    total = sum(len(texts[k]) for k in marked) or everything
    return list(zip(losses(marked), losses(set(range(len(rows))))))


@pytest.mark.parametrize("targets", [{1, 2, 5}, {3}, set()])
def test_scores_equal_plain_counts_without_the_document_itself(spark, monkeypatch, targets):
    monkeypatch.setattr(lm_scores, "BLOCK", 100)
    monkeypatch.setattr(lm_scores, "TOKENS", 7)
    rows = [(1, "a b a b c"), (2, "the cat sat on the mat, the cat"), (2, "another text of the same id"), (3, None), (4, ""), (5, "ünïcode 　 слово the cat"), (6, "a b a b c"), (6, "a b a b c"), (7, "x " * 50), (None, "no id at all")]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, block string")
    marks = spark.createDataFrame([(k, 1) for k in [*targets, *targets, None]], "doc_id long, text int")
    found = sorted((row.doc_id or 0, row.n_tokens, round(row.target_loss, 6), round(row.corpus_loss, 6)) for row in lm_scores.score_documents(docs, marks).collect())
    plain = zip(rows, plain_scores(rows, targets))
    assert found == sorted((doc_id or 0, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) + 1, round(a, 6), round(b, 6)) for (doc_id, text), (a, b) in plain)
