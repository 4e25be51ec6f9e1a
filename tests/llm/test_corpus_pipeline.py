"""The stages from documents to token ids, on rows with repeated, shared and missing ids."""

from __future__ import annotations

import random

import pytest
from flightlake.llm import licenses, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, raw string, cuts string, first string"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or ""), "r", "c", "f") for i, text in rows], SCHEMA)


def texts(found) -> list:
    return sorted(((row.doc_id, row.text) for row in found.collect()), key=str)


def test_a_short_phrase_repeated_many_times_is_a_passage(spark):
    phrase = " ".join(["buy now"] * 60)
    docs = table(spark, [(k, f"{sentence(20 + k, 60)}\n{phrase}\n{sentence(30 + k, 60)}") for k in range(4)])
    assert {row.doc_id for row in substrings.repeated_passages(docs).collect()} == {0, 1, 2, 3}


@pytest.mark.parametrize("changed", [False, True])
def test_a_license_is_known_in_other_line_lengths_but_not_with_another_clause(spark, changed):
    text = licenses.full_texts(spark).where("license_id = 'Apache-2.0'").first().text
    joined = "\n\n".join(" ".join(part.split()) for part in text.split("\n\n"))
    if changed:
        assert "(c) You must retain" in joined
        joined = joined.replace("(c) You must retain", "(c) You must remove")
    docs = spark.createDataFrame([(1, joined)], "doc_id long, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark, licenses.full_texts(spark))).where("line_no is null")
    assert [row.license_id for row in found.collect()] == ([] if changed else ["Apache-2.0"])
