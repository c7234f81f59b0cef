"""Find known licences by the digest of their normalised text.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spelling.  Once these are evened out, equal licences have equal
digests, and finding them is a hash join of whole texts: a document, each of
its paragraphs and each of its lines is looked up among the known digests.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings and words that licences use for the same thing; the first becomes the second.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub licence": "sublicense",
    "sub license": "sublicense",
    "organisation": "organization",
    "authorisation": "authorization",
    "favour": "favor",
    "whilst": "while",
    "merchantibility": "merchantability",
    "per cent": "percent",
    "noninfringement": "non infringement",
    "copyright holders": "copyright owners",
    "copyright holder": "copyright owner",
    "creative commons attribution noncommercial": "cc by nc",
    "creative commons attribution sharealike": "cc by sa",
    "creative commons attribution": "cc by",
    "gnu gpl": "gnu general public license",
}

# One-line notices: each phrase is used with each name.
PHRASES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "Distributed under the {}",
    "Available under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
    "This project is licensed under the terms of the {}",
    "SPDX-License-Identifier: {}",
)
NAMES = {
    "MIT": ("MIT", "MIT License"),
    "ISC": ("ISC", "ISC License"),
    "Apache-2.0": ("Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD-2-Clause", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD-3-Clause", "BSD 3-Clause License", "New BSD License"),
    "GPL-2.0": ("GPL-2.0", "GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GPL-3.0", "GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-3.0": ("LGPL-3.0", "GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "AGPL-3.0": ("AGPL-3.0", "GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "MPL-2.0": ("MPL-2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0-1.0", "CC0 1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
}

# What follows "copyright" in the sentences of licences, which may be wrapped before it; else a holder follows.
PROSE = (
    r"(?:notices?|holders?|owners?|ownership|laws?|lines?|disclaimers?|interests?|licen[cs]es?|permissions?|statements?|"
    r"treaty|doctrines|patents?|resulting|also|like|those|and|are|as|by|for|if|in|is|of|on|or|that|to|with|"
    r"the (?:software|program|library|work|licensed))\b"
)
# A line that states a copyright; after a comma at its end it goes on in the next line.
COPYRIGHT_LINE = (
    r"(?m)^[^\w\n(©]*(?:\(?copyright\b(?:[^\w\n]*(?:\(c\)|©|\d)|[^\w\n]+(?!" + PROSE + r")\w)|\(c\)[^\w\n]*\d{4}|©)"
    r"[^\n]*(?:(?<=,|,\r)\n[^\n]*)?$"
)
# Titles that stand above short licences in some copies only.
HEADING = (
    r"^(?:(?:the )?(?:(?:mit|expat|isc|zlib(?: libpng)?|(?:new |modified |revised |simplified )?bsd(?: (?:zero|\d) clause)?|"
    r"(?:zero|\d) clause bsd) )?licen[cs]e(?: (?:mit|expat|isc|zlib|0?bsd(?: \d clause)?))?\n+)+"
)
# The publisher of the GNU licences moved.
ADDRESS = r" ?\b(?:675 mass ave|59 temple place|51 franklin st(?:reet)?)\b.{0,40}?\bma 0\d{4}(?: \d{4})?(?: usa)?\b"


def normalised(text: Column) -> Column:
    """A licence text without what copies of it differ in; line breaks stay."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"(?m)^[^\w\n]*all rights reserved[^\w\n]*$", "")
    text = F.regexp_replace(text, r"\bhttps?://(?:www\.)?", "")
    text = F.regexp_replace(text, r"\bv(?:ersion)? ?(?=\d)", "version ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(text, r" *\n *", "\n")
    return F.regexp_replace(F.btrim(text, F.lit(" \n")), HEADING, "")


def evened(text: Column) -> Column:
    """Give a normalised text on one line its standard spellings."""
    for written, standard in EQUIVALENT.items():
        text = F.regexp_replace(text, rf"\b{written}\b", standard)
    text = F.regexp_replace(text, ADDRESS, "")
    text = F.regexp_replace(text, r"\b\d (?=redistributions |neither the name )", "")  # some copies have bullets
    return F.regexp_replace(text, r"(?<=\bneither the name of ).{1,100}?(?= nor the names of )", "the copyright owner")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences the library knows: license_id and text."""
    full = json.loads(resources.files(__package__).joinpath("licenses.json").read_text("utf-8"))
    rows = [(name, text) for name, texts in full.items() for text in texts]
    # Some copies leave out the advice on use that follows the terms, or a part of it.
    end = "END OF TERMS AND CONDITIONS"
    for mark in ("Copyright [yyyy]", end):
        rows += [(name, text[: text.index(mark)]) for name, text in rows if mark in text]
    rows += [(name, text[: text.index(end) + len(end)]) for name, text in rows if end in text]
    rows += [(spdx, phrase.format(name)) for spdx, names in NAMES.items() for name in names for phrase in PHRASES]
    return spark.createDataFrame(rows, "license_id string, text string")


def cues(texts: list[str]) -> list[str]:
    """A few words such that each of the texts holds one, as it was written.

    Words that other spellings could stand for don't count.
    """
    rewritten = {w for pair in EQUIVALENT.items() for phrase in pair for w in phrase.split()} | {"version"}
    left = [{w for w in t.split() if w.isalpha() and w not in rewritten} for t in texts]
    chosen = []
    while left:
        counts = Counter(w for words in left for w in words)
        if not counts:
            return [""]  # some text has no such word, so every document is looked at
        chosen.append(min(counts, key=lambda w: (-counts[w] * (len(w) - 2), w)))  # long words are rare elsewhere
        left = [words for words in left if chosen[-1] not in words]
    return chosen


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per id: the licence that a text is, and those it carries.

    ``license_id`` is set if the whole text is a known licence or notice;
    ``notices`` lists the licences found as a whole text, paragraph or line,
    each once, in order of name; ``n_notices`` counts the places.  Null and
    empty texts carry none.  Rows that repeat an id are reported together.
    An empty table gives no rows; other columns are not read.

    ``known`` is a catalog of (license_id, text), not corpus data.  It passes
    through Spark's driver, which picks the words that spare most texts their
    digest.
    """
    one_line = F.regexp_replace(normalised(F.col("text")), r"\n+", " ")
    known = known.select("license_id", evened(one_line).alias("text")).groupBy("text")
    known = known.agg(F.min("license_id").alias("license_id"))
    texts = [r["text"] for r in known.select("text").collect()]
    digests = known.select(F.sha2("text", 256).alias("digest"), "license_id")
    lengths = sorted({len(t) for t in texts})

    def has_cue(text: Column) -> Column:
        return reduce(lambda a, b: a | b, (F.contains(text, F.lit(c)) for c in cues(texts)), F.lit(False))

    whole = F.regexp_replace("clean", r"\n+", " ")
    paragraphs = F.transform(F.split("clean", r"\n\n+"), lambda p: F.translate(p, "\n", " "))
    lines = F.split("clean", r"\n+")
    parts = F.array_union(F.array_union(F.array(whole), paragraphs), lines)
    found = (
        docs.where(has_cue(F.lower(F.col(text)))).select(F.col(key).alias("doc_id"), normalised(F.col(text)).alias("clean"))
        .select("doc_id", whole.alias("whole"), F.explode(parts).alias("part"))
        .where(has_cue(F.col("part")))
        .withColumn("is_whole", F.col("part") == F.col("whole"))
        .select("doc_id", "is_whole", evened(F.col("part")).alias("part"))
        .where(F.length("part").isin(lengths))
        .withColumn("digest", F.sha2("part", 256))
        .join(digests, "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("is_whole"), F.col("license_id"))).alias("license_id"),
            F.array_sort(F.collect_set("license_id")).alias("notices"),
            F.count(F.lit(1)).alias("n_notices"),
        )
        .withColumnRenamed("doc_id", "found_id")
    )
    ids = docs.select(F.col(key).alias("doc_id")).distinct()
    return ids.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id",
        "license_id",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )
