"""Licence notices in documents: exact phrases, and notices that a text block contains up to small changes.

A block is a line with as many of the words after it as the longest notice
has, since notices are usually wrapped, and a notice template is a set of words.
The block contains the template if it holds at least a given share of the template's words. The join
that finds all such pairs orders words by how often the blocks have them and
compares only the rare ones first: a pair that is similar enough must share a
word among the first few of both (prefix filter), the block must be long
enough (length filter), and the words left after the shared one must suffice
(positional filter).
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

# Phrases that name a licence wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening sentences of common licence notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
CONTAINED = 0.8
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP_IN_LINE = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column, gap: str = WORD_GAP) -> Column:
    """Lower-cased words, one blank between two.

    ``lower`` also folds letters outside A-Z; that changes no word's bounds.
    """
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), gap, " "))


def _count(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("long")


def text_blocks(docs: DataFrame, following: int) -> DataFrame:
    """``doc_id, text_id, words``: every line that has words, with the ``following`` words after it."""
    lines = F.filter(F.transform(F.split(normal_words(F.col("text"), GAP_IN_LINE), "\n"), F.trim), lambda line: line != "")

    def block(line: Column, i: Column) -> Column:
        after = F.transform(F.slice("lines", i + 2, following), lambda x: F.substring_index(x, " ", following))
        return F.concat_ws(" ", line, F.substring_index(F.array_join(after, " "), " ", following))

    return (docs.where("text IS NOT NULL").select("doc_id", "text_id", lines.alias("lines"))
            .select("doc_id", "text_id", F.explode(F.transform("lines", block)).alias("words")))


def template_matches(blocks: DataFrame, notices: list[tuple[str, str]], contained: float = CONTAINED) -> DataFrame:
    """``doc_id, text_id, label, score`` for every block (column ``words``) and notice it contains.

    ``score`` is the share of the notice's distinct words that the block has.
    """
    spark = blocks.sparkSession
    split = lambda text: sorted(set("".join(c if c.isalnum() else " " for c in text.lower()).split()))
    sets = [(label, split(text)) for label, text in notices]
    needs = [ceil(contained * len(words) - 1e-9) for _, words in sets]
    least = min(needs)
    vocabulary = sorted({w for _, words in sets for w in words})
    known = F.array_intersect(F.split("words", " "), F.array(*map(F.lit, vocabulary)))
    blocks = stored(spark, blocks.withColumn("words", known).where(F.size("words") >= least), "licence-blocks")

    counts = dict(blocks.select(F.explode("words").alias("w")).groupBy("w").count().collect())  # one row a notice word
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ordered = blocks.select("doc_id", "text_id", F.array_sort(F.transform("words", lambda w: ranks[w])).alias("block"))

    rows = []
    for number, ((label, words), need) in enumerate(zip(sets, needs)):
        notice = sorted(rank[w] for w in words)
        rows += [(r, i, number, label, need, notice) for i, r in enumerate(notice[:len(notice) - need + 1])]
    prefixes = spark.createDataFrame(rows, "rank int, i int, notice int, label string, need int, wanted array<int>")

    size = F.size("block")
    opened = ordered.select("*", F.posexplode(F.slice("block", F.lit(1), size - least + 1)).alias("j", "rank"))
    close = (size >= F.col("need")) & (1 + F.least(F.size("wanted") - 1 - F.col("i"), size - 1 - F.col("j")) >= F.col("need"))
    common = F.size(F.array_intersect("block", "wanted"))
    return (opened.join(F.broadcast(prefixes), "rank").where(close).where(common >= F.col("need"))
            .select("doc_id", "text_id", "label", (common / F.size("wanted")).alias("score")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str]] | None = None, contained: float = CONTAINED) -> DataFrame:
    """Licence labels of each document.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of a phrase),
    ``first_word`` and ``last_word`` (smallest and largest start of one,
    counted in words from 0, else null), ``base_labels`` (of phrases),
    ``labels`` (with those of notices), both sorted and comma-joined, and
    ``score``: 1 with a phrase, else the best containment of a notice, else 0.
    A null text counts as empty. Every row gives one row, repeated ones too.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    longest = max(len("".join(c if c.isalnum() else " " for c in text).split()) for _, text in notices)
    matches = (template_matches(text_blocks(docs, longest), notices, contained).groupBy("doc_id", "text_id")
               .agg(F.collect_set("label").alias("more"), F.max("score").alias("best")))

    words = F.col("words")
    base = docs.select("doc_id", "text_id", normal_words(F.col("text")).alias("words"))
    places, labels, firsts, lasts = F.lit(0), [], [], []
    for phrase, label in phrases.items():
        alone = f"(?<![^ ]){phrase}(?![^ ])"
        has = F.contains(words, F.lit(phrase))
        split = F.split(words, alone)
        places = places + F.when(has, F.size(split) - 1).otherwise(0)
        found = has & (F.size(split) > 1)
        labels.append(F.when(found, F.lit(label)))
        firsts.append(F.when(found, _count(F.trim(split[0]))))
        lasts.append(F.when(found, _count(words) - _count(F.trim(F.element_at(split, -1))) - len(phrase.split())))
    base = base.select("doc_id", "text_id", _count(words).alias("n_words"), places.cast("long").alias("n_base"),
                       F.array_min(F.array(*firsts)).alias("first_word"), F.array_max(F.array(*lasts)).alias("last_word"),
                       F.array_compact(F.array(*labels)).alias("own"))
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    same = base.doc_id.eqNullSafe(matches.doc_id) & (base.text_id == matches.text_id)
    more = F.coalesce("more", F.array().cast("array<string>"))
    return base.join(matches, same, "left").select(
        base.doc_id, "n_words", "n_base", "first_word", "last_word", joined(F.col("own")).alias("base_labels"),
        joined(F.concat("own", more)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
