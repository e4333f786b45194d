"""Whole texts that are a known licence, by the digest of their canonical form.

The canonical form ignores letter case, punctuation, spacing, copyright lines and equivalent spellings, so one
hash join against the digests of known licences finds all their usual variants.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.tables import broadcast_if_small

# Spellings that count as equal, after hyphens have become gaps; the later ones see what the earlier ones made.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
             "non infringement": "noninfringement", "merchantibility": "merchantability", "organisation": "organization",
             "https": "http", "copyright owner or contributors": "copyright holder or contributors",
             "51 franklin st": "51 franklin street", "59 temple place suite 330 boston ma 02111 1307":
             "51 franklin street fifth floor boston ma 02110 1301", "675 mass ave cambridge ma 02139":
             "51 franklin street fifth floor boston ma 02110 1301"}

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


def longer_licences() -> list[tuple[str, str, str]]:
    """The licences in the folder licence_texts: a file is named by its identifier and starts with the title's lines."""
    texts = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("marketspark.llm").joinpath("licence_texts").iterdir()
                   if f.name.endswith(".txt"))
    return [(name, *text.split("\n\n", 1)) for name, text in texts]


# Known licences: identifier, title, text without its copyright line.
KNOWN = [
    ("MIT", "MIT License", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

""" + AS_IS),
    ("MIT-0", "MIT No Attribution", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
to whom the Software is furnished to do so.

""" + AS_IS),
    ("ISC", "ISC License", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

""" + ISC_WARRANTY),
    ("0BSD", "BSD Zero Clause License", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted.

""" + ISC_WARRANTY),
    *longer_licences(),
]
# The line between the terms of a licence and the advice on how to use it, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Words of a text in lower case, without lines that state a copyright or a holder's name, in one spelling."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^[^a-z0-9\n]*(?:(?:copyright\b|\(c\)|©)[^\n]*(?:[0-9]{4}|\(c\)|©|<year>|\[year\]|\[yyyy\])[^\n]*"
                             r"|all rights reserved[^a-z0-9\n]*)$", " ")
    plain = F.regexp_replace(plain, r"neither\s+the\s+names?\s+of\s[^.;]{1,200}?\snor\s+the\s+names\s+of\s",
                             "neither the name of the copyright holder nor the names of ")
    # Two blanks between words, so that neighbouring words are replaced independently.
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, common in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling.replace(' ', '  ')} "), F.lit(f" {common.replace(' ', '  ')} "))
    return F.btrim(plain)


def with_digest(docs: DataFrame) -> DataFrame:
    """docs (text, ...) with the digest of the canonical text instead of the text."""
    plain = docs.select("*", canonical(F.col("text")).alias("plain")).drop("text")
    return plain.withColumn("digest", F.when(F.col("plain") != "", F.sha2("plain", 256))).drop("plain")


def known_digests(spark: SparkSession, known: list[tuple[str, str, str]] = KNOWN) -> DataFrame:
    """(licence, digest) of known licences, each with and without its title, its list numbers and what follows its terms."""
    rows = spark.createDataFrame(known, "licence string, title string, body string")
    terms = F.substring_index("body", END_OF_TERMS, 1)
    rows = rows.select("licence", "title", F.explode(F.array("body", terms, F.concat(terms, F.lit(END_OF_TERMS)))).alias("body"))
    texts = rows.select("licence", F.explode(F.array("body", F.concat_ws("\n", "title", "body"))).alias("text"))
    unnumbered = F.regexp_replace("text", r"(?m)^[\x20\t]*\(?[0-9]{1,2}[.)][\x20\t]+", "")
    texts = texts.select("licence", F.explode(F.array("text", unnumbered)).alias("text"))
    return with_digest(texts).groupBy("digest").agg(F.min("licence").alias("licence"))


def licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, licence) for every row of docs (doc_id, text); known has (digest, licence).

    licence is null for a text that is none of them. A null text, or one without letters and digits, has no digest.
    """
    known = known.groupBy("digest").agg(F.min("licence").alias("licence"))
    return (with_digest(docs.select("doc_id", "text")).join(broadcast_if_small(known), "digest", "left")
            .select("doc_id", "digest", "licence"))
