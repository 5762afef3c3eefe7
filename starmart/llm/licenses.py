"""License notices in documents: exact phrases, and blocks of text that hold most of a notice's words.

The second search is an exact set-similarity join between the text blocks (sentences, also those
wrapped over several lines, and paragraphs without an end mark)
and a small table of notices. Words are ordered by how many documents hold them. A block that
holds ``needed`` of a notice's words must hold one of its rarest, so only these words are looked
up (prefix filter), only blocks with enough words are compared (length filter), and only if
enough of the notice's words follow the one that was met (position filter).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices as authors write them, by label.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under the creative commons attribution noncommercial license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    # Any version, also the Lesser and Affero ones.
    ("gpl", "under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("all-rights-reserved", "all rights reserved"),
]
CONTAINMENT = 0.8
#: Everything in ASCII but letters and digits separates words.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaced(text: Column) -> Column:
    """The words of a text with single blanks between them, in their own case."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _BREAKS, " "))


def _lower_words(spaced: Column) -> Column:
    return F.filter(F.split(F.translate(spaced, _CAPITALS, _SMALL), " "), lambda w: w != "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Positions at which a phrase's words stand one after the other."""
    parts = phrase.split(" ")
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    match = lambda i: F.forall(F.array(*(F.get(words, i + k) == p for k, p in enumerate(parts))), lambda same: same)
    return F.when(F.size(words) >= len(parts), F.filter(starts, match)).otherwise(F.array().cast("array<int>"))


def notices_by_rarity(documents: DataFrame, notices: list[tuple[str, str]], text_col: str, containment: float) -> list[tuple]:
    """(number, label, words from the rarest on, needed) of each notice, by counts over all documents."""
    vocabulary = sorted({w for _, text in notices for w in text.split(" ")})
    held = documents.select(F.explode(F.array_intersect(_lower_words(_spaced(F.col(text_col))), F.lit(vocabulary))).alias("word"))
    documents_with = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    out = []
    for number, (label, text) in enumerate(notices):
        words = sorted(set(text.split(" ")), key=lambda w: (documents_with.get(w, 0), w))
        out.append((number, label, words, math.ceil(containment * len(words))))
    return out


def notice_blocks(documents: DataFrame, notices: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, label, score) for every text block that holds at least ``containment`` of a notice's words."""
    spark = documents.sparkSession
    ordered = notices_by_rarity(documents, notices or NOTICES, text_col, containment)
    prefixes = [(number, label, words, needed, position, words[position]) for number, label, words, needed in ordered
                for position in range(len(words) - needed + 1)]
    table = F.broadcast(spark.createDataFrame(prefixes, "notice int, label string, words array<string>, needed int, position int, word string"))
    rare = "|".join(sorted({p[5] for p in prefixes}))
    # Most documents hold none of the rare words and are done here.
    likely = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.col("text").rlike(rf"(?i)(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])({rare})(?![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"))
    blocks = likely.select("id", F.explode(F.split("text", r"\n\s*\n|(?<=[.!?])\s")).alias("block"))
    blocks = blocks.select("id", F.array_distinct(_lower_words(_spaced(F.col("block")))).alias("held"))
    met = blocks.select("id", "held", F.explode("held").alias("word")).join(table, "word").where(
        (F.size("held") >= F.col("needed")) & (F.size("words") - F.col("position") >= F.col("needed")))
    overlap = F.size(F.array_intersect("held", "words"))
    return met.where(overlap >= F.col("needed")).select("id", "label", (overlap / F.size("words")).alias("score"))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, notices: list[tuple[str, str]] | None = None,
                  containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document.

    ``n_base``, ``first_word`` and ``last_word`` are about the exact phrases, with words counted
    from 0. ``score`` is 1 for a phrase, else the best share of a notice's words in one block,
    or 0. Ids identify rows. A null or empty text has no words and no labels; other columns are
    ignored.
    """
    phrases = phrases or PHRASES
    base = documents.select(F.col(id_col).alias("id"), _spaced(F.col(text_col)).alias("spaced"))
    some = "|".join(phrases)
    n_words = F.when(F.col("spaced") == "", 0).otherwise(F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "), F.lit(""))) + 1)
    base = base.withColumn("n_words", n_words.cast("long")).withColumn(
        "_words", F.when(F.col("spaced").rlike(f"(?i)(?<![^ ])({some})(?![^ ])"), _lower_words(F.col("spaced"))))
    found = F.array(*(F.struct(F.lit(label).alias("label"), phrase_places(F.col("_words"), phrase).alias("at")) for phrase, label in phrases.items()))
    base = base.withColumn("_found", F.when(F.col("_words").isNotNull(), F.filter(found, lambda p: F.size(p["at"]) > 0)))
    at = F.flatten(F.transform("_found", lambda p: p["at"]))
    base = base.select("id", "n_words", F.coalesce(F.size(at), F.lit(0)).alias("n_base"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
                       F.coalesce(F.array_distinct(F.transform("_found", lambda p: p["label"])), F.array().cast("array<string>")).alias("base"))
    blocks = notice_blocks(documents, notices, containment, id_col, text_col).groupBy("id").agg(
        F.collect_set("label").alias("more"), F.max("score").alias("share"))
    joined = base.join(blocks, "id", "left")
    names = lambda labels: F.array_join(F.array_sort(labels), ",")
    return joined.select(
        F.col("id").alias(id_col), "n_words", F.when(F.col("n_base") > 0, F.col("n_base")).otherwise(0).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"), names(F.col("base")).alias("base_labels"),
        names(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
