"""Licence scan by lookup of canonical digests.

A text is brought into canonical form: lower case, no copyright lines, equal
spellings made one, and every run of punctuation and white space one space.
The digest of the whole form is joined to the digests of known licence texts.
Documents are looked up as a whole and line by line, since a notice such as
"Released under the MIT License." stands as a line of its own.

Odd rows: a NULL text, like one without letters or digits, matches nothing.
Rows that repeat an id are reported each on its own with the matches of all of
them; rows without an id have none. Other columns are ignored.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence matching treats as equal: first the variant, then the form kept.
EQUAL_SPELLINGS = [
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("analyse", "analyze"),
    ("artefact", "artifact"), ("authorisation", "authorization"), ("authorised", "authorized"),
    ("calibre", "caliber"), ("cancelled", "canceled"), ("catalogue", "catalog"), ("centre", "center"),
    ("copyright owner", "copyright holder"), ("favour", "favor"), ("fulfilment", "fulfillment"),
    ("initialise", "initialize"), ("judgement", "judgment"), ("labelling", "labeling"),
    ("licence", "license"), ("noncommercial", "non commercial"),
    ("organisation", "organization"), ("per cent", "percent"), ("practise", "practice"),
    ("programme", "program"), ("realise", "realize"), ("recognise", "recognize"),
    ("sub license", "sublicense"), ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
]

# Longer licences in full, one file each, which begin with their title.
TEXTS_FOLDER = Path(__file__).with_name("license_texts")
LAST_TERM = "END OF TERMS AND CONDITIONS"
RESERVED = "All rights reserved."
# Titles that files put above texts without one of their own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["The BSD 2-Clause License"],
    "BSD-3-Clause": ["The BSD 3-Clause License"],
}

# Notices by which a text names its licence, and short licences in full.
KNOWN_TEXTS = {
    "LicenseRef-All-Rights-Reserved": [RESERVED],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released under CC0 1.0."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    ],
}

START_CHARS = 48

# A line with a year or an owner behind the sign. Words like "copyright notice" may begin
# a line of the terms, and the terms of some licences hold notices of their own.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n(©]*(?:copyright[ \t]*(?:\(c\)|©)?[ \t,]*[0-9]{4}|(?:\(c\)|©)[ \t]*(?:copyright[ \t]*)?[0-9]{4}"
    r"|copyright[ \t]*(?:\(c\)|©)[ \t]*(?=\p{L})|©[ \t]*(?=\p{L}))(?![0-9,.\s-]*(?:free\s+software\s+foundation|year\s+your\s+name)).*$"
)


def canonical(text: Column) -> Column:
    """The canonical form of a licence text; empty without letters or digits."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for variant, form in EQUAL_SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(form))
    return text


def whole_texts() -> list[tuple[str, str]]:
    """(id, text) of the licences in full, as files hold them: with and without
    the title, the appendix on how to apply them, and a line that reserves all
    rights below the copyright line."""
    found = []
    for path in sorted(TEXTS_FOLDER.glob("*.txt")):
        title, body = path.read_text(encoding="utf-8").split("\n\n", 1)
        found.append((path.stem, title, body))
        if LAST_TERM in body:
            found.append((path.stem, title, body[: body.index(LAST_TERM)] + LAST_TERM))
            found.append((path.stem, title, body[: body.index(LAST_TERM)]))
    found += [(name, "", KNOWN_TEXTS[name][-1]) for name in ("MIT", "ISC")]
    return [
        (name, f"{head}\n\n{reserved}\n\n{body}")
        for name, title, body in found
        for head in {"", title, *TITLES.get(name, [])}
        for reserved in ("", RESERVED)
    ]


def known_licenses(spark: SparkSession) -> DataFrame:
    """(``license_id``, ``text``) of the built-in texts."""
    rows = [(name, text) for name, texts in KNOWN_TEXTS.items() for text in texts] + whole_texts()
    return spark.createDataFrame(rows, "license_id string, text string")


def _first_word(text: Column) -> Column:
    return F.substring_index(text, " ", 1)


def _may_begin_with(words: set[str]) -> Column:
    """Whether the canonical form of ``text`` may begin with one of ``words``, from
    its first characters alone. Most lines fail here and need no full comparison."""
    start = canonical(F.substring("text", 1, START_CHARS))
    # Notices and spellings of two words may be cut short by the end of the start.
    open_ended = {"", "copyright", "c", *(variant.split()[0] for variant, _ in EQUAL_SPELLINGS if " " in variant)}
    cut_off = (F.length("text") > START_CHARS) & ~F.contains(start, F.lit(" "))
    return cut_off | _first_word(start).isin(*sorted(words | open_ended))


def license_matches(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``line``, ``license_id``) for every known text that a document
    holds: ``line`` counts from 1, and is 0 where the whole text matches."""
    digest = F.sha2(canonical(F.col("text")), 256)
    known = (
        licenses.select("license_id", "text")
        .where(F.length(canonical(F.col("text"))) > 0)
        .select("license_id", digest.alias("digest"))
        .distinct()
    )
    heads = {r["head"] for r in licenses.select(_first_word(canonical(F.col("text"))).alias("head")).distinct().collect()}
    units = F.concat(F.array("text"), F.split("text", "\n"))
    return (
        docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
        .select("id", F.posexplode(units).alias("line", "text"))
        .where(_may_begin_with(heads))
        .select("id", "line", digest.alias("digest"))
        .join(known, "digest")
        .select(F.col("id").alias(id_col), "line", "license_id")
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``licenses`` (sorted ids of the known texts it
    holds), ``n_notices`` (lines that match) and ``whole_text`` (the licence
    that its whole text is, if any)."""
    found = (
        license_matches(docs, licenses, id_col, text_col)
        .groupBy(F.col(id_col).alias("id"))
        .agg(
            F.array_sort(F.collect_set("license_id")).alias("licenses"),
            F.countDistinct(F.when(F.col("line") > 0, F.col("line"))).alias("n_notices"),
            F.min(F.when(F.col("line") == 0, F.col("license_id"))).alias("whole_text"),
        )
    )
    return (
        docs.select(docs[id_col].alias("id"))
        .join(found, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
            F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
            "whole_text",
        )
    )
