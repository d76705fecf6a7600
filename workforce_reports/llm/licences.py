"""Recognise licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings are levelled out, and what is
left is hashed.  A document's whole text and each of its lines are then looked up among the digests of
known licences; partial resemblance never counts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in licence texts, after lower-casing and with punctuation as spaces.
EQUIVALENT_SPELLINGS = {
    " licence ": " license ",
    " licenced ": " licensed ",
    " released ": " licensed ",
    " this work is ": " ",
    " this software is ": " ",
    " this file is ": " ",
    " version ": " ",
    " v ": " ",
    " gnu general public license ": " gnu gpl ",
    " creative commons ": " cc ",
    " attribution noncommercial ": " by nc ",
    " non commercial ": " noncommercial ",
    " sub license ": " sublicense ",
    " all rights reserved ": " ",
    " copyright owner ": " copyright holder ",
    " copyright holders ": " copyright holder ",
}

# One-line notices by licence identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0."],
}

# Short whole licences, without their copyright lines; ``licence_texts`` holds the others.
FULL_TEXTS = {
    "MIT": ["""MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""],
    "ISC": ["""ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""],
}

NO_WORD = r"[^\p{L}\p{N}\n]+"
# A statement names a sign or a year (or the place for one); licences also wrap before the bare word "copyright".
YEAR = r"(?:19|20)\d\d\b"
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?:[^\p{L}\p{N}\n]*(?:\(c\)|©|yyyy\b|year\b)|[^\n]*\b" + YEAR + r")"
    r"|\(c\)[^\p{L}\p{N}\n]*(?:copyright\b|" + YEAR + r")|©)[^\n]*$"
)
TERMS_END = "END OF TERMS AND CONDITIONS"


def level_spellings(text: Column) -> Column:
    """Put one spelling for all that mean the same; words stand between single spaces."""
    for spelling, meant in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(meant))
    return text


def plain_lines(text: Column) -> Column:
    """The text in lower case without punctuation, each line between spaces; copyright statements come out empty."""
    lowered = F.lower(text)
    named = F.contains(lowered, F.lit("copyright")) | F.contains(lowered, F.lit("(c)")) | F.contains(lowered, F.lit("©"))
    level = F.when(named, F.regexp_replace(lowered, COPYRIGHT_LINE, "")).otherwise(lowered)
    level = F.replace(F.regexp_replace(level, NO_WORD, " "), F.lit("\n"), F.lit(" \n "))
    return F.replace(F.concat(F.lit(" "), level, F.lit(" ")), F.lit("  "), F.lit(" "))


def digests(texts: DataFrame) -> DataFrame:
    """Turn rows (.., text) into (.., line, digest): the whole text is line 0, its lines count from 1; blank ones are left out."""
    plain = texts.withColumn("text", plain_lines(F.col("text")))
    # Spellings are levelled once more over the whole, where they may run across line breaks.
    joined = F.array_join(F.filter(F.transform(F.split("text", "\n"), lambda line: F.trim(line)), lambda line: line != ""), " ")
    whole = F.trim(level_spellings(F.concat(F.lit(" "), joined, F.lit(" "))))
    lines = F.transform(F.split(level_spellings(F.col("text")), "\n"), lambda line: F.trim(line))
    rows = plain.select(*texts.drop("text").columns, F.posexplode(F.concat(F.array(whole), lines)).alias("line", "content"))
    return rows.where("content <> ''").withColumn("digest", F.sha2("content", 256)).drop("content")


def known_digests(spark: SparkSession, known: Mapping[str, list[str]]) -> DataFrame:
    """Rows (licence, digest) of the whole texts in ``known``."""
    listed = json.dumps([{"licence": name, "text": text} for name, texts in known.items() for text in texts])
    rows = spark.range(1).select(F.inline(F.from_json(F.lit(listed), "array<struct<licence:string,text:string>>")))
    return digests(rows).where("line = 0").groupBy("digest").agg(F.min("licence").alias("licence"))


def whole_licences() -> dict[str, list[str]]:
    """All whole licences by identifier, also without their title or what follows the end of their terms."""
    found = {name: list(texts) for name, texts in FULL_TEXTS.items()}
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        name = file.name.removesuffix(".txt").removesuffix(".regents")
        found.setdefault(name, []).append(file.read_text(encoding="utf-8"))
    for name, texts in found.items():
        untitled = [text.split("\n", 1)[1] for text in texts if text.startswith(("MIT", "ISC", "BSD"))]
        terms = [text.split(TERMS_END)[0] + end for text in texts if TERMS_END in text for end in ("", TERMS_END)]
        found[name] = texts + untitled + terms
    return found


def known_licences() -> dict[str, list[str]]:
    whole = whole_licences()
    return {name: NOTICES.get(name, []) + whole.get(name, []) for name in {**NOTICES, **whole}}


def find_licences(docs: DataFrame, known: Mapping[str, list[str]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, licences) for the documents with findings: an array of (line, licence); line 0 is the whole text.

    Null and empty texts hold no licence.  Rows that repeat an id are read as one document, in which equal
    findings count once.  An empty table gives an empty result; other columns are not read.  ``known``
    is the caller's list and small enough for every task to hold its digests.
    """
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    found = digests(texts).join(F.broadcast(known_digests(docs.sparkSession, known)), "digest")
    return found.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("line", "licence"))).alias("licences"))
