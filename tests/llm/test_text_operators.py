"""The text operators on small tables, against brute force, round trips and libraries.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from flightlake.llm import bpe, licenses, lm_scores, mixing, near_duplicates, quality_rules, queries, sharding, store, substrings, token_counts, topk

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, taken string"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    long, passage = sentence(1, 300), sentence(2, 70)
    words = long.split()
    return {
        1: long,
        2: long,
        3: " ".join(words[:150] + ["changed"] + words[151:]),
        4: " ".join(words[:100] + ["other", "words"] + words[102:]),
        5: f"{sentence(3, 90)} {passage} {sentence(4, 80)}",
        6: f"{sentence(5, 60)}\n{passage} {sentence(6, 120)}",
        7: None,
        8: "",
        9: " \n\t ",
        10: "One two",
        11: "one TWO",
        12: "a a a a a a",
        13: sentence(7, 20_000),
        14: "Straße ① 日本語 🙂 " * 30 + "x" * 500,
        15: "same line\nsame line\n\nlast # line",
        16: sentence(8, 120),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with odd rows, and columns named like the operators' own."""
    rows = [(i, t, None if i == 4 else f"s{i % 3}", "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows) -> dict:
    return {row.doc_id: row for row in rows.collect()}


def test_bpe_agrees_with_the_library_and_decodes_to_the_text(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    decoded = by_id(bpe.decode_documents(bpe.encode_documents(docs, path), path))
    for i, text in texts.items():
        assert list(decoded[i].ids) == library.encode_ordinary(text or ""), i
        assert bytes(decoded[i].decoded) == (text or "").encode(), i
    assert bpe.encode_documents(empty, path).count() == 0


def test_bpe_merges_very_long_pre_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    draw = random.Random(5)
    long = ["".join(draw.choices("etaoinshr", k=30_000)), "a" * 9999, "ab" * 5000]
    assert bpe.encoder(path).encode(long).to_pylist() == [library.encode_ordinary(text) for text in long]


def test_token_counts_agree_with_the_library(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = by_id(token_counts.count_tokens(docs, path, 4096))
    for i, text in texts.items():
        n = len(library.encode(text or ""))
        assert (counted[i].n_bytes, counted[i].n_tokens, counted[i].over_limit) == (len((text or "").encode()), n, n > 4096), i
    assert token_counts.count_tokens(empty, path, 4096).count() == 0
    known = token_counts.piece_counts(path)
    odd = [" ", "  ", " a", "a ", "▁", "a▁b ▁", "<s>", "\n \n", "a   b\t c"]
    assert token_counts.count_texts(odd, known).tolist() == [len(library.encode(text)) for text in odd]


def test_search_agrees_with_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    draw = random.Random(3)
    rows = [(i, [float(draw.randint(-3, 3)) for _ in range(5)]) for i in range(150)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")]), (204, []), (None, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "id long, x array<double>").select("id", topk.integer_vector(F.col("x"), 4).alias("vector"))
    found = defaultdict(list)
    for row in topk.search(vectors, vectors.where("id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    held = [(i, [int(4 * x) for x in v]) for i, v in rows] + [(204, [])]
    for query, vector in held[:150:10]:
        scores = [(i, sum(a * b for a, b in zip(vector, v))) for i, v in held if i != query]
        assert found[query] == sorted(scores, key=lambda s: (-s[1], s[0]))[:5]
    assert topk.search(vectors.limit(0), vectors, 5).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_positions(spark, docs, texts, empty):
    many = spark.range(3000).select("id", F.repeat(F.lit("x"), (F.col("id") % 700).cast("int")).alias("text"))
    rows = sharding.shard_documents(many.withColumnRenamed("id", "doc_id"), 8).collect()
    size, places = Counter(), defaultdict(list)
    for row in rows:
        size[row.shard] += row.size
        places[row.shard].append(row.position)
    assert max(size.values()) - min(size.values()) < 0.001 * sum(size.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    odd = by_id(sharding.shard_documents(docs, 3))
    assert {i: row.size for i, row in odd.items()} == {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    assert sharding.shard_documents(empty, 3).count() == 0


def test_a_new_shard_takes_slots_and_the_others_keep_theirs(spark):
    sizes = spark.range(400).selectExpr("cast(id as int) as v_slot", "100 + id % 7 as bytes").cache()
    first = sharding.deal_slots(sizes, 8)
    before = {row.v_slot: row.shard for row in first.collect()}
    after = {row.v_slot: row.shard for row in sharding.rebalance(first, sizes, 9).collect()}
    load = Counter()
    for row in sizes.collect():
        load[after[row.v_slot]] += row.bytes
    assert after.keys() == before.keys()
    assert sum(after[slot] != before[slot] for slot in before) < 400 / 9 + 10
    assert max(load.values()) < 1.05 * min(load.values())


def repeat_words(words: list[str]) -> int:
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})


def test_text_statistics_agree_with_plain_counts(docs, texts, empty):
    measured = by_id(quality_rules.measure(docs))
    for i, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        row, repeated = measured[i], repeat_words(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, i
        assert row.base_failed == (len(words) < 50 or 2 * repeated > len(words))
    assert quality_rules.measure(empty).count() == 0


def test_learned_rules_judge_documents_they_have_not_seen(spark):
    good = [(i, sentence(i, 80), 1) for i in range(200)]
    bad = [(i, sentence(i, 80).replace(" ", "# "), 0) for i in range(200, 260)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in good + bad], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad if i % 2], "doc_id long, quality int")
    kept = by_id(quality_rules.judge(docs, labels))
    assert {i for i, row in kept.items() if not row.kept} == {i for i, _, _ in bad}
    assert quality_rules.keep_good(docs, labels).count() == len(good)
    assert quality_rules.judge(docs, labels.limit(0)).where("kept").count() == len(good + bad)


def test_rules_are_learned_for_rare_junk(spark):
    """2% junk full of symbols, and 10% good texts with a few."""
    text = lambda i: sentence(i, 80).replace(" ", "# ", 79 if i % 50 == 0 else 3 + i % 4 if i % 10 == 1 else 0)
    docs = spark.createDataFrame([(i, text(i)) for i in range(1000)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 50 = 0, 0, 1) as quality")
    kept = by_id(quality_rules.judge(docs, labels))
    assert {i for i, row in kept.items() if not row.kept} == set(range(0, 1000, 50))


def test_rules_are_learned_from_a_bounded_sample(spark):
    labels = spark.range(20_000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    some = quality_rules.sample_labels(labels.union(labels), most=1000)
    assert 850 < some.count() < 1150
    assert quality_rules.sample_labels(labels, most=20_000).count() == 20_000


def test_mix_comes_near_its_targets(spark, docs, empty):
    rows = [(i, sentence(i, 40 + i % 90), None if i % 5 == 0 else f"s{i % 5}") for i in range(600)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target, taken = {}, Counter()
    for row in mixing.mix_documents(many, (5, 2, 1)).collect():
        assert 0 <= row.taken <= 3 * row.size
        target[row.source], taken[row.source] = row.target, taken[row.source] + row.taken
    total = sum(len(text.split()) for _, text, _ in rows)
    assert sum(target.values()) == pytest.approx(total)
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)
    mixed = mixing.mixed_documents(many, (5, 2, 1))
    assert mixed.columns == many.columns
    assert {row.text for row in mixed.collect()} <= {text for _, text, _ in rows}
    whole = {row.source: row.n for row in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert all(whole[s] == pytest.approx(target[s], rel=0.02) for s in target)
    assert mixing.mixed_documents(docs, (5, 2, 1)).columns == docs.columns
    assert mixing.mix_documents(empty, (5, 2, 1)).count() == 0


def test_small_sources_come_near_their_targets_beside_a_large_one(spark):
    large = spark.range(300).selectExpr("id as doc_id", "repeat('word ', 10000) as text", "'large' as source")
    small = spark.range(300, 340).selectExpr("id as doc_id", "repeat('word ', 10) as text", "concat('small', id div 2) as source")
    sums = mixing.mix_documents(large.union(small), (5, 2, 1)).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"))
    rows = sums.collect()
    assert len(rows) == 21 and all(row.taken == pytest.approx(row.target, rel=0.01) for row in rows)


def test_a_source_of_two_long_documents_gives_its_target(spark):
    docs = spark.createDataFrame([(1, "word " * 9000, "a"), (2, "word " * 9000, "a"), (3, "word " * 3000, "b")], "doc_id long, text string, source string")
    rows = mixing.mix_documents(docs, (1, 1)).collect()
    taken = Counter()
    for row in rows:
        taken[row.source] += row.taken
    assert all(taken[row.source] == pytest.approx(row.target, rel=0.01) for row in rows)


@pytest.mark.parametrize("sizes, blocks", [([70, 20, 10], 7), ([5, 5, 5, 5], 6), ([1000, 3, 3, 1], 50), ([8, 4, 2, 1, 1], 3), ([1], 9)])
def test_blocks_go_to_the_highest_quotients(spark, sizes, blocks):
    won = [0] * len(sizes)
    for _ in range(blocks):
        won[max(range(len(sizes)), key=lambda k: (sizes[k] / (2 * won[k] + 1), -k))] += 1
    targets = spark.createDataFrame([(k, float(size)) for k, size in enumerate(sizes)], "n_source int, target double")
    assert [row.blocks for row in mixing.apportion(targets, blocks).orderBy("n_source").collect()] == won


def test_targets_stop_at_a_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size long")
    target = {row.source: row.target for row in mixing.source_targets(sizes, (5, 2, 1)).collect()}
    assert target["a"] == 30 and target[None] == 270
    assert target["b"] == pytest.approx(1200) and target["c"] == pytest.approx(600)


def shingles(text: str | None) -> set:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_agree_with_all_pairs(spark, texts, empty):
    base, rows = sentence(50, 160).split(), dict(texts)
    for i in range(100, 180):  # near copies on both sides of the limit
        draw = random.Random(i)
        rows[i] = " ".join(f"new{i}" if draw.random() < (i % 8) / 100 else w for w in base)
    sets = {i: shingles(text) for i, text in rows.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(5)
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_copies_around_the_limit_agree_with_all_pairs(spark):
    """Copies of one text with edits of their own, most of them too far from any hub."""
    base, draw, copies = sentence(40, 140).split(), random.Random(41), {}
    for i in range(120):
        words = base.copy() if i % 3 or i < 3 else copies[i - 3].split()
        for _ in range(draw.randint(3, 7)):
            at = draw.randrange(len(words))
            words[at : at + 1] = draw.choice([[], [sentence(draw.randrange(10**6), 1)], [words[at], "and"]])
        copies[i] = " ".join(words)
    sets = {i: shingles(text) for i, text in copies.items()}
    least = {i: i for i in sets}
    for i, j in itertools.combinations(sets, 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and least[i] != least[j]:
            low, high = sorted((least[i], least[j]))
            least = {k: low if v == high else v for k, v in least.items()}
    assert 5 < len(set(least.values())) < 115
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(copies.items()), "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == least


def test_tokens_are_counted_in_parts_that_leave_no_tables(spark, monkeypatch):
    sets = {1: range(0, 40), 2: range(5, 45), 3: range(200, 240), 4: range(8, 48)}
    component = {1: 1, 2: 2, 3: 3, 4: 1}
    tables = spark.createDataFrame([(k, list(v)) for k, v in sets.items()], "set_id long, tokens array<long>")
    apart = spark.createDataFrame([(7, k, component[k]) for k in sets], "entry long, set_id long, component long")
    kept = []
    keep = near_duplicates.Store.keep
    monkeypatch.setattr(near_duplicates.Store, "keep", lambda self, rows: kept.append((self, keep(self, rows))) or kept[-1][1])
    store = near_duplicates.Store(tables)
    found = near_duplicates.promising(apart, tables, store).collect()

    def held(k: int) -> int:
        return len(set(sets[k]) & {t for j in sets if component[j] != component[k] for t in sets[j]})

    assert {r.set_id: r.common for r in found} == {k: held(k) for k in sets if 100 * held(k) >= 75 * len(sets[k])}
    others = {own.folder for own, _ in kept} - {store.folder}
    assert others and all(spark.read.parquet(folder).count() == 0 for folder in others)


@pytest.mark.parametrize("job", [near_duplicates.near_duplicates, substrings.repeated_passages])
def test_only_the_tables_of_a_result_stay(spark, docs, monkeypatch, job):
    folders = []
    start = store.Store.__init__
    monkeypatch.setattr(store.Store, "__init__", lambda self, rows: start(self, rows) or folders.append(self.folder))
    files = job(docs).inputFiles()
    others = [folder for folder in folders if not any(folder in file for file in files)]
    assert files and others and all(spark.read.parquet(folder).count() == 0 for folder in others)


def test_rows_without_a_partner_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(store.SETTINGS, "spark.sql.autoBroadcastJoinThreshold", "-1")
    sets = store.write_table(spark.range(1000).selectExpr("id as set_id", "array(id, 1L) as tokens"), f"{tmp_path}/sets")
    pairs = store.write_table(spark.createDataFrame([(1, 2), (3, 3)], "a long, b long"), f"{tmp_path}/pairs")
    plans = []
    write = type(pairs.write).parquet
    monkeypatch.setattr(type(pairs.write), "parquet", lambda self, path: plans.append(near_duplicates.similar(pairs, sets)._jdf.queryExecution().optimizedPlan().toString()) or write(self, path))
    assert store.write_table(near_duplicates.similar(pairs, sets), f"{tmp_path}/similar").count() == 0
    assert plans[0].count("might_contain") >= 2


def test_repeated_passages_are_found_and_cut(docs, texts, empty):
    passages = substrings.repeated_passages(docs).cache()
    assert {row.doc_id for row in passages.select("doc_id").distinct().collect()} == {1, 2, 3, 4, 5, 6}
    cut = by_id(substrings.cut_passages(docs, passages))
    assert set(texts) - set(cut) == {2}
    assert all(cut[i].text == texts[i] for i in cut if i not in (3, 4, 6))
    left = len(WORD.findall(cut[6].text))
    assert 180 <= left < 215
    assert substrings.repeated_passages(empty).count() == 0


def test_licenses_are_known_by_their_whole_text(spark, empty):
    mit = next(text for name, text in licenses.NOTICES if name == "MIT" and len(text) > 500)
    rows = [
        (1, "Copyright (c) 2001 A. Nobody\n\n" + mit.upper().replace("SUBLICENSE", "sub-license").replace('"', "'")),
        (2, "Some words.\nreleased under the MIT licence\nMore words."),
        (3, "This text speaks of the MIT License, but has none."),
        (4, None),
        (5, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    assert sorted((row.doc_id, row.license_id, row.line_no) for row in found) == [(1, "MIT", None), (2, "MIT", 2)]
    assert licenses.scan_licenses(empty, licenses.known_licenses(spark)).count() == 0


def test_a_license_is_found_whatever_its_words(spark):
    own = spark.createDataFrame([("own", "Do what you like with this work.")], "license_id string, text string")
    docs = spark.createDataFrame([(1, "do what you like with this work"), (2, "Title\nDo what you like, with this work!")], "doc_id long, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark, own)).collect()
    assert sorted((row.doc_id, row.license_id, row.line_no or 0) for row in found) == [(1, "own", 0), (2, "own", 2)]


def test_full_texts_of_common_licenses_are_found(spark, tmp_path):
    texts = licenses.full_texts(spark).withColumn("doc_id", F.monotonically_increasing_id())
    texts.select("doc_id", F.concat(F.lit("Copyright (c) 2001 A. Nobody\n\n"), "text").alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_licenses(spark, str(tmp_path)).where("line_no is null")
    expected = {row.doc_id: row.license_id for row in texts.collect()}
    assert {row.doc_id: row.license_id for row in found.collect()} == expected
    assert {"BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only", "MPL-2.0", "Zlib", "Unlicense"} <= set(expected.values())


def test_scores_tell_held_out_targets_from_others(spark, docs, empty):
    like = [(i, sentence(i, 60)) for i in range(60)]
    unlike = [(i, sentence(i, 60).translate(str.maketrans("abcdefghij", "jihgfedcba")).replace("a", "zz")) for i in range(60, 120)]
    both = spark.createDataFrame(like + unlike, "doc_id long, text string")
    targets = both.where("doc_id < 30").select("doc_id")
    score = {i: row.score for i, row in by_id(lm_scores.score_documents(both, targets)).items()}
    assert max(score[i] for i in range(30, 60)) < min(score[i] for i in range(60, 120))
    odd = by_id(lm_scores.score_documents(docs, targets))
    assert odd[7].n_tokens == odd[8].n_tokens == 1 and odd[10].n_tokens == 3
    assert lm_scores.score_documents(empty, targets).count() == 0


def test_scores_know_words_and_phrases_in_any_script(spark, monkeypatch):
    """The same words in another order, in a script that is rare in the corpus."""
    monkeypatch.setattr(lm_scores, "BLOCK", 40_000)
    common = " ".join(chr(0x4E00 + i) * 20 for i in range(70))
    cyrillic = [chr(0x430 + i) + chr(0x431 + i) for i in range(20)]
    rows = []
    for i in range(120):
        draw = random.Random(i)
        phrases = [cyrillic[k : k + 2] for k in range(0, 20, 2)]
        draw.shuffle(phrases)
        words = [w for phrase in phrases for w in (phrase if i < 60 else phrase[::-1])]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, *((i, common) for i in range(200, 400))], "doc_id long, text string")
    score = {i: row.score for i, row in by_id(lm_scores.score_documents(docs, docs.where("doc_id < 30"))).items()}
    assert len(score) == 320
    assert max(score[i] for i in range(30, 60)) < min(score[i] for i in range(60, 120))
