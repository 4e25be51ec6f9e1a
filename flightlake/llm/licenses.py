"""License scans by canonical digest.

A license text is recognised whole: case, punctuation, copyright lines and
equivalent spellings are normalised away, and the digest of what is left is
looked up among the digests of known licenses and notices. The unit is the
whole document, and each of its lines, since a notice often is one line.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short licenses and usual notices, by SPDX identifier. Longer texts are given as a table.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    ),
]

# Spellings that mean the same in a license, the first being the one replaced.
SPELLINGS = [
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("organisation", "organization"),
    ("recognised", "recognized"),
    ("favour", "favor"),
    ("per cent", "percent"),
    ("copyright owner", "copyright holder"),
    ("v", "version"),
    ("gpl", "gnu general public license"),
    ("https", "http"),
]


def canonical(text: Column) -> Column:
    """A license text reduced to what tells it from others: lower-case words and
    numbers, one space between them."""
    # A copyright line has the word, then a year or the sign; or the sign first. "(c)" is
    # also the third item of a list, so a year must follow it there.
    lines = F.regexp_replace(text, r"(?im)^[^\w\n]*(?:copyright\b[^\n]*?(?:\d{4}|\(c\)|©)|\(c\)[\s,]*\d{4}|©)[^\n]*$", " ")
    lines = F.regexp_replace(lines, r"(?im)^\W*all rights reserved\W*$", " ")
    plain = F.trim(F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}]+", " "))
    # Most texts have none of these spellings, which one search tells.
    some = plain.rlike(rf"\b(?:{'|'.join(s[0] for s in SPELLINGS)})\b")
    return F.when(some, reduce(lambda x, s: F.regexp_replace(x, rf"\b{s[0]}\b", s[1]), SPELLINGS, plain)).otherwise(plain)


def full_texts(spark: SparkSession) -> DataFrame:
    """The full texts of common licenses (license_id, text), from this package's files.
    A file is named by SPDX identifier; what follows a ~ tells wordings apart."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return spark.createDataFrame([(f.stem.split("~")[0], f.read_text("utf-8")) for f in files], "license_id string, text string")


def known_licenses(spark: SparkSession, texts: DataFrame | None = None) -> DataFrame:
    """Digests of known licenses (license_id, digest): the built-in ones, and
    those of `texts` (license_id, text)."""
    known = spark.createDataFrame(NOTICES, "license_id string, text string")
    if texts is not None:
        known = known.unionByName(texts.select("license_id", "text"))
    return (
        known.select("license_id", canonical(F.col("text")).alias("canon"))
        .where("canon <> ''")
        .groupBy(F.sha2("canon", 256).alias("digest"))
        .agg(F.min("license_id").alias("license_id"))
    )


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every license found: doc_id, license_id, line_no (from 1; null where the
    whole document is the license) and digest. Documents without one, with a
    null or an empty text give no row; repeated rows repeat their findings. Every
    text and every line is digested, whatever its words."""
    text = F.col("text")
    lines = F.transform(F.split(text, "\r?\n"), lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("unit")))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line_no"), text.alias("unit")))
    # A document of one line is that line.
    units = F.when(F.instr(text, "\n") > 0, F.concat(whole, lines)).otherwise(whole)
    found = (
        docs.where("text is not null")
        .select("doc_id", F.explode(units).alias("u"))
        .select("doc_id", "u.line_no", F.sha2(canonical(F.col("u.unit")), 256).alias("digest"))
    )
    return found.join(known, "digest").select("doc_id", "license_id", "line_no", "digest")
