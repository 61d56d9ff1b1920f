"""Licence scan: named licences, and passages of licence texts.

Names are looked up as phrases. Passages are found by diagonal voting: every run
of a few words of every document is joined by its hash to its places in the licence
texts; hits with the same offset between document and licence lie on one diagonal.
Neighbouring diagonals, which a word added or left out splits, are merged. A passage
counts if it meets enough places of the licence, each counted once, and if enough of
its words stand there in the same order.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlog.llm.columns import let
from hearthlog.llm.staging import staged

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: All words of each licence, or of its usual notice if the licence is long.
TEXTS = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions the above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the software the "
    "software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors "
    "or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
    "otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by "
    "applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
    "without warranties or conditions of any kind either express or implied see the license for the specific language "
    "governing permissions and limitations under the license",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version this program is distributed in the hope that it will be useful but without any warranty without even the "
    "implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for "
    "more details you should have received a copy of the gnu general public license along with this program if not "
    "see https www gnu org licenses",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice "
    "this list of conditions and the following disclaimer in the documentation and or other materials provided with "
    "the distribution neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission this software "
    "is provided by the copyright holders and contributors as is and any express or implied warranties including but "
    "not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in "
    "no event shall the copyright holder or contributors be liable for any direct indirect incidental special "
    "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss "
    "of use data or profits or business interruption however caused and on any theory of liability whether in "
    "contract strict liability or tort including negligence or otherwise arising in any way out of the use of this "
    "software even if advised of the possibility of such damage",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies the software is "
    "provided as is and the author disclaims all warranties with regard to this software including all implied "
    "warranties of merchantability and fitness in no event shall the author be liable for any special direct indirect "
    "or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an "
    "action of contract negligence or other tortious action arising out of or in connection with the use or "
    "performance of this software",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
    "distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
    "compile sell or distribute this software either in source code form or as a compiled binary for any purpose "
    "commercial or non commercial and by any means in jurisdictions that recognize copyright laws the author or "
    "authors of this software dedicate any and all copyright interest in the software to the public domain we make "
    "this dedication for the benefit of the public at large and to the detriment of our heirs and successors we "
    "intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to "
    "this software under copyright law the software is provided as is without warranty of any kind express or implied "
    "including but not limited to the warranties of merchantability fitness for a particular purpose and "
    "noninfringement in no event shall the authors be liable for any claim damages or other liability whether in an "
    "action of contract tort or otherwise arising from out of or in connection with the software or the use or other "
    "dealings in the software",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "reserved": "all rights reserved",
}
#: Words hashed together; diagonals that are merged; longest gap inside a passage.
GRAM, NEAR, GAP = 3, 3, 30
#: A passage covers so much of its own span, and so many places of the licence or
#: half of them.
MIN_COVER, MIN_PLACES = 0.6, 12


def license_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, in lower case."""
    lowered = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: Column) -> Column:
    return let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (GRAM - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, GRAM)))))


def _numbered(rows: DataFrame, name: str, keys: list[str], begin: str, end: str, gap: int | Column) -> DataFrame:
    """Number the groups of rows that lie more than `gap` apart."""
    along = Window.partitionBy(*keys).orderBy(begin, end)
    apart = F.col(begin) > F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1)) + gap
    marked = rows.withColumn(name, F.coalesce(apart, F.lit(True)).cast("int"))
    return marked.withColumn(name, F.sum(name).over(along.rowsBetween(Window.unboundedPreceding, 0)))


def same_words(span: list[str], licence: list[str]) -> int:
    """How many words of a span stand in a licence in the same order."""
    return sum(block.size for block in SequenceMatcher(None, span, licence, autojunk=False).get_matching_blocks())


def _compared(texts: dict[str, str]):
    """A function of columns: the words that a span has in common with a licence."""
    licences = {label: text.split() for label, text in texts.items()}

    @F.pandas_udf(T.LongType())
    def compare(spans: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series([same_words(list(span), licences[label]) for span, label in zip(spans, labels)], dtype="int64")

    return compare


def passages(docs: DataFrame, texts: dict[str, str] = TEXTS) -> DataFrame:
    """Passages of licence texts in documents (row_key, text): row_key, label,
    first_word, last_word, and cover, the share of the licence that is there."""
    listed = docs.sparkSession.createDataFrame(list(texts.items()), "label string, words string")
    # The places that a passage meets are bits, so that each counts once, however often it is hit.
    bits = [f"bits{i}" for i in range(max(text.count(" ") for text in texts.values()) // 64 + 1)]
    places = listed.select("label", F.greatest(F.size(F.split("words", " ")) - (GRAM - 1), F.lit(1)).alias("places"), F.posexplode(_grams(F.split("words", " "))).alias("place", "gram"))
    places = places.select("*", *(F.expr(f"if(place div 64 = {i}, shiftleft(1L, place % 64), 0L)").alias(name) for i, name in enumerate(bits)))
    hits = docs.select("row_key", F.posexplode(_grams(license_words(F.col("text")))).alias("at", "gram"))
    hits = hits.join(F.broadcast(places), "gram")  # a few rows for each word of `texts`
    met = [F.bit_or(name).alias(name) for name in bits]
    diagonals = hits.groupBy("row_key", "label", "places", (F.col("at") - F.col("place")).alias("diagonal"), F.floor(F.col("at") / GAP).alias("stretch")).agg(
        F.min("at").alias("low"), F.max("at").alias("high"), *met)
    # First apart by place, then by diagonal, so that a hit on a far diagonal can't split a
    # passage; then by place again, for what such hits alone held together. A licence of a
    # few words may follow itself at once.
    areas = _numbered(diagonals, "area", ["row_key", "label"], "low", "high", GAP)
    strips = _numbered(areas, "strip", ["row_key", "label", "area"], "diagonal", "diagonal", F.least(F.lit(NEAR), F.col("places") - 1))
    merged = _numbered(strips, "passage", ["row_key", "label", "area", "strip"], "low", "high", GAP)
    found = merged.groupBy("row_key", "label", "places", "area", "strip", "passage").agg(F.min("low").alias("low"), F.max("high").alias("high"), *met)
    votes = sum((F.bit_count(name) for name in bits), F.lit(0))
    likely = found.select("row_key", "label", "low", "high", votes.alias("votes"), "places").where(
        (F.col("votes") >= MIN_COVER * (F.col("high") - F.col("low") + 1)) & (F.col("votes") >= F.least(F.lit(MIN_PLACES), F.col("places") / 2)))
    # Written first: Spark then knows its size, and needn't move the texts if it is small.
    likely = staged(likely, "likely-passages")
    length = F.col("high") - F.col("low") + GRAM
    spans = docs.select("row_key", "text").join(likely, "row_key").select(likely["*"], F.slice(license_words(F.col("text")), F.col("low") + 1, length).alias("span"))
    real = spans.withColumn("same", _compared(texts)("span", "label")).where(F.col("same") >= MIN_COVER * length)
    # Licences share clauses: inside a longer passage of one, those of others don't count.
    before = Window.partitionBy("row_key").orderBy("low", F.desc("high"), F.desc("votes")).rowsBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy("row_key", "low", "high", "votes")
    real = real.withColumn("inside", F.coalesce(F.max("high").over(before) >= F.col("high"), F.lit(False)))
    real = real.withColumn("inside", F.min("inside").over(alike)).where(~F.col("inside"))
    return real.select("row_key", "label", F.col("low").cast("long").alias("first_word"), (F.col("high") + GRAM - 1).cast("long").alias("last_word"),
                       (F.col("same") / (F.col("places") + GRAM - 1)).alias("cover"))


def _named(words: Column, phrase: str) -> Column:
    """Number of places of a phrase, and the first and last of them."""
    spaces = lambda text: (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")
    size = phrase.count(" ") + 1
    pieces = let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), lambda s: F.split(s, f" {phrase}(?= )"))
    places = let(pieces, lambda p: F.when(F.size(p) > 1, F.struct(
        (F.size(p) - 1).cast("long").alias("n"), spaces(p[0]).alias("first"),
        (F.size(words) - spaces(F.element_at(p, -1)) + 1 - size).cast("long").alias("last"))))
    return F.when(F.array_contains(words, phrase.split(" ")[0]), places)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, texts: dict[str, str] = TEXTS) -> DataFrame:
    """Licences that documents (doc_id, text) name or quote.

    Returns for each row doc_id, n_words, n_base (places of all phrases), first_word
    and last_word (the first and last place, words counted from 0; null without
    one), base_labels and labels (also of quoted texts; both sorted, comma-joined,
    empty if none) and score (1 for a name, else the greatest share of a licence
    that is quoted, else 0). A null or empty text has no words and no licence.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    quoted = staged(passages(keyed, texts).groupBy("row_key").agg(
        F.collect_set("label").alias("quoted"), F.max("cover").alias("cover")), "passages")
    named = keyed.select("doc_id", "row_key", license_words(F.col("text")).alias("words")).select(
        "doc_id", "row_key", F.size("words").cast("long").alias("n_words"),
        F.array(*(_named(F.col("words"), phrase).alias("x") for phrase in phrases)).alias("named"))
    base = F.array_compact(F.zip_with("named", F.array(*map(F.lit, phrases.values())), lambda n, label: F.when(n.isNotNull(), label)))
    places = F.filter("named", lambda n: n.isNotNull())
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return named.join(quoted, "row_key", "left").select(
        "doc_id", "n_words",
        F.aggregate(places, F.lit(0).cast("long"), lambda total, n: total + n["n"]).alias("n_base"),
        F.array_min(F.transform(places, lambda n: n["first"])).alias("first_word"),
        F.array_max(F.transform(places, lambda n: n["last"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("quoted", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"),
    )
