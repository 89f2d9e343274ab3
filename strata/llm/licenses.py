"""Licence mentions found by diagonal voting.

A template is a known licence phrase or notice.  Word pairs of every text are
joined by hash with the word pairs of the templates.  A hit at text position i
and template position j votes for the diagonal i - j, the place where the template
would start.  A run that follows the template piles its votes on one diagonal;
skipped or added words move the rest to a neighbouring one, so diagonals close to
each other are merged.  A place is accepted when enough of the template stands
there in its order, in a stretch that a changed notice can take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a licence; all their words must stand in a row.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Sentences of licence notices; part of the words may differ.
NOTICES = [
    ("all-rights-reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc", "this work is licensed under a creative commons attribution international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
]
#: What ASCII has besides digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals at most this far apart are one place in a notice.
NEAR = 3
#: Share of a notice's word pairs that must vote.
LEAST_SHARE = 0.7


def words(text):
    """Lower-cased words of a text column; NULL has none.

    ``lower`` also changes letters outside ASCII, but never whether a character
    separates words.
    """
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _pairs(column):
    """Hash of each word with its successor, at the place of the first."""
    return F.zip_with(column, F.slice(column, 2, F.size(column)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _templates(spark) -> DataFrame:
    """One row per word pair of a template: a fixed table of a few hundred rows."""
    rows = [(n, label, exact, text) for n, (label, text, exact) in enumerate(
        [(label, text, True) for label, text in PHRASES] + [(label, text, False) for label, text in NOTICES])]
    split = spark.createDataFrame(rows, "template int, label string, exact boolean, text string").withColumn("w", words(F.col("text")))
    return split.select("template", "label", "exact", (F.size("w") - 1).alias("pairs"), F.posexplode(_pairs(F.col("w"))).alias("at", "pair")).where("pair is not null")


def _best_span(hits, pairs):
    """The longest run of hits in template order, as (found, -start).

    ``hits`` are (place, at) by place, one a place at most, as no template has a word
    pair twice.  Words added in one spot cost a pair, so a notice that keeps
    enough pairs is longer than its template by NEAR words for each one lost.
    """
    width = (pairs + NEAR * (pairs - F.ceil(LEAST_SHARE * pairs))).cast("int")

    def longest(best, hit):  # best holds the longest run that ends at each template position
        longer = 1 + F.coalesce(F.array_max(F.slice(best, 1, hit["at"])), F.lit(0))
        return F.transform(best, lambda length, at: F.when(at == hit["at"], F.greatest(length, longer)).otherwise(length))

    def from_hit(first, n):
        later = F.filter(F.slice(hits, n + 2, width), lambda h: (h["place"] < first["place"] + width) & (h["at"] > first["at"]))
        found = 1 + F.aggregate(later, F.array_repeat(F.lit(0), pairs), longest, F.array_max)
        return F.struct(found.alias("found"), (first["at"] - first["place"]).alias("before"))

    return F.array_max(F.transform(hits, from_hit))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence phrases and notices in every document.

    Returns one row per document: doc_id, n_words, and matches, an array of
    (start, label, exact, share): the word where the template starts, its label,
    whether it is a phrase found word for word, and the share of it found.
    Documents equal in doc_id and text each get a row with the same matches.
    """
    templates = F.broadcast(_templates(docs.sparkSession))
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    # One more place, at -1 and without a pair, stands for the document itself.
    places = split.select("doc_id", "text_hash", F.size("w").alias("n_words"),
                          F.posexplode(F.concat(F.array(F.lit(None).cast("long")), _pairs(F.col("w")))).alias("place", "pair"))
    hits = places.join(templates, "pair", "left").where("place = 0 or template is not null")
    document = ["doc_id", "text_hash", "n_words"]
    votes = hits.groupBy(*document, "template", "label", "exact", "pairs", (F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("voted"), F.count("*").alias("rows"))
    # A new place begins where a diagonal is far from the one before it.
    order = Window.partitionBy(*document, "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(order)
    begins = F.when(gap.isNull() | (gap > F.when(F.col("exact"), 0).otherwise(NEAR)), 1).otherwise(0)
    hits = F.transform("voted", lambda at: F.struct((F.col("diagonal") + at).alias("place"), at.alias("at")))
    merged = votes.withColumn("hits", hits).withColumn("begins", begins).withColumn("span", F.sum("begins").over(order)).groupBy(
        *document, "template", "label", "exact", "pairs", "span").agg(
        F.min("diagonal").alias("start"), F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"), F.sum("rows").alias("rows"))
    # Most places have too few votes in any order; only the others are looked at closely.
    voted = F.size(F.array_distinct(F.transform("hits", lambda h: h["at"])))
    in_order = ~F.col("exact") & (voted / F.col("pairs") >= LEAST_SHARE)
    merged = merged.withColumn("best", F.when(in_order, _best_span(F.col("hits"), F.col("pairs")))).withColumns({
        "found": F.coalesce("best.found", voted), "start": F.coalesce(-F.col("best.before"), "start")})
    share = F.col("found") / F.col("pairs")
    match = F.when(share >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE), F.struct(
        F.greatest("start", F.lit(0)).cast("long").alias("start"), "label", "exact", share.alias("share")))
    found = merged.groupBy(*document).agg(
        F.sort_array(F.collect_list(match)).alias("matches"), F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("copies"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "matches")
