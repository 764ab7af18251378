"""Licence texts found by the digest of their canonical form.

Canonical form: lower case, copyright lines and list markers dropped, equivalent
spellings made one, and everything but letters and digits turned into single spaces.  Texts that
differ only in these respects have equal digests, so a join on the digest finds
them, whatever the size of the corpus or the list.

Two kinds of text are looked up: whole documents (a licence file), and whole
lines (the notice that names the licence of a work).  Whole texts are known with
and without their title, and without the advice on use that follows the terms.
The folder ``licence_texts`` has one for each SPDX identifier.

Defined results: a null or empty text has the digest of the empty text and no
licence.  A document that repeats a notice lists it once.  A null id is kept.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: SPDX identifiers with their texts, and with common notices of one line
KNOWN_LICENCES = [
    ("MIT", f"""MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

{_WARRANTY}"""),
    ("ISC", f"""ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

{_ISC_WARRANTY}"""),
    ("0BSD", f"""BSD Zero Clause License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.

{_ISC_WARRANTY}"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
]

#: spellings that licence texts use for the same word, as patterns
EQUIVALENT = [
    (r"\blicen[cs]e([sd]?)\b", "license$1"),
    (r"\bsub-?licen[cs]e\b", "sublicense"),
    (r"\bnon-infringement\b", "noninfringement"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bwhilst\b", "while"),
    (r"https://", "http://"),
    (r" & ", " and "),
]

#: every known text has one of these
_MARK = r"(?i)licen[cs]|redistribution and use|permission to use"
_TITLE = re.compile(r"\A(?:MIT|ISC|BSD [\w-]+(?: Clause)?) License\n+")
_AFTER_TERMS = re.compile(r"(END OF TERMS AND CONDITIONS).*\Z", re.S)


def known_texts() -> list[tuple[str, str]]:
    """Every known licence text and notice with its SPDX identifier."""
    folder = files("eventscope.llm") / "licence_texts"
    shipped = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    texts = KNOWN_LICENCES + shipped
    return texts + [
        (name, short)
        for name, text in texts
        for short in (_TITLE.sub("", text), _AFTER_TERMS.sub(r"\1", text), _AFTER_TERMS.sub("", text))
        if short != text
    ]


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the text's canonical form."""
    form = F.regexp_replace(
        F.lower(text),
        r"(?m)^[ \t*#/;-]*(?:(?:copyright *(?:\(c\)|©|[0-9\[{<])|©|\(c\) ).*|all rights reserved\.?[ \t\r]*)$"
        r"|^[ \t]*\(?[0-9a-z][.)][ \t]+",
        " ",
    )
    for spelling, one in EQUIVALENT:
        form = F.regexp_replace(form, spelling, one)
    return F.sha2(F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]++", " ")), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence``, ``digest`` of a list of licences."""
    return (
        spark.createDataFrame(known_texts() if texts is None else texts, "licence string, text string")
        .select("licence", canonical_digest(F.col("text")).alias("digest"))
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )


def scan_licences(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``licence`` (of a document that is a licence text as a whole),
    ``notices`` (licences that whole lines name, in order) and ``n_notices``
    (such lines), for every document."""
    known = known_digests(documents.sparkSession) if known is None else known
    text = F.coalesce("text", F.lit(""))
    marked = documents.select("doc_id", text.alias("text")).where(F.col("text").rlike(_MARK))
    lines = (
        marked.select("doc_id", F.explode(F.split("text", r"\R")).alias("line"))
        .where(F.col("line").rlike(_MARK))
        .select("doc_id", canonical_digest(F.col("line")).alias("digest"), F.lit(False).alias("whole"))
    )
    whole = marked.select("doc_id", canonical_digest(F.col("text")).alias("digest"), F.lit(True).alias("whole"))
    found = (
        whole.unionByName(lines)
        .join(known, "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
            F.count_if(~F.col("whole")).alias("n_notices"),
        )
    )
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        "licence",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )
