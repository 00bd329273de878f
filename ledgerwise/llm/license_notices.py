"""License notices in text, found by an exact set-similarity join with notice templates.

A template is contained in a block of words when the block has at least a given share
of its distinct words.  Words are ordered by the number of documents that have them,
rarest first.  If a block shares enough words with a template, one of them is among
the template's first few (the prefix), so only words of some prefix are joined with the
templates.  Blocks too short for the template, and blocks with too few template words
from the joined one on, are left out before the exact comparison.

Everything is DataFrame functions; only the templates' own words reach the driver.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.joins import broadcast_if_small
from ledgerwise.session import checkpoint_root

LEAST_SHARE = 0.8

# Exact phrases that name a license, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Wording of common license notices, by label.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the Software), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
                 " compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
              " Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("gpl-2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
              " Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
              " not distributed with this file, You can obtain one at"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
]

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all non-ASCII characters, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _plain_words(text: str) -> list[str]:
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``docs`` (with an array ``words``) plus ``n_base``, ``first_word``, ``last_word`` and ``phrase_labels``.

    A place is where a phrase's words stand one after another; word numbers start at 0.
    """
    docs = docs.withColumn("spaced", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    count, first, last, labels = F.lit(0), [], [], []
    for phrase, label in phrases.items():
        found = F.col("spaced").contains(f" {phrase} ")
        before = F.substring_index("spaced", f" {phrase} ", 1)
        after = F.substring_index("spaced", f" {phrase} ", -1)
        spaces = lambda part: F.char_length(part) - F.char_length(F.replace(part, F.lit(" "), F.lit("")))
        count = count + F.when(found, F.regexp_count("spaced", F.lit(f"(?= {phrase} )"))).otherwise(0)
        first.append(F.when(found, spaces(before)))
        last.append(F.when(found, F.size("words") - spaces(after) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return docs.select(
        "*", count.cast("bigint").alias("n_base"), F.array_min(F.array(*first)).cast("bigint").alias("first_word"),
        F.array_max(F.array(*last)).cast("bigint").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("phrase_labels")).drop("spaced")


def ordered_templates(words: DataFrame, notices: list[tuple[str, str]], share: float) -> DataFrame:
    """One row per word of a template's prefix: ``word, template, label, words, rest, span, least``.

    ``words`` has an array ``words`` per document.  ``words`` of the result are the
    template's distinct words, rarest first; ``rest`` those from the joined word on;
    ``span`` its length as text; ``least`` how many of its words a block must have.
    """
    templates = [(label, _plain_words(text)) for label, text in notices]
    vocabulary = sorted({word for _, text in templates for word in text})
    known = F.array(*[F.lit(word) for word in vocabulary])
    counts = words.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count()
    frequency = {row["word"]: row["count"] for row in counts.collect()}
    rows = []
    for number, (label, text) in enumerate(templates):
        ordered = sorted(set(text), key=lambda word: (frequency.get(word, 0), word))
        least = math.ceil(share * len(ordered) - 1e-9)
        rows += [(ordered[i], number, label, ordered, ordered[i:], len(text), least) for i in range(len(ordered) - least + 1)]
    return words.sparkSession.createDataFrame(
        rows, "word string, template int, label string, words array<string>, rest array<string>, span int, least int")


def contained_notices(docs: DataFrame, notices: list[tuple[str, str]], share: float) -> DataFrame:
    """``text_key, template, label, block, containment`` of every block that contains a template.

    ``docs`` has ``text_key`` and an array ``words``.  For a template of n words, blocks are
    2n words long and start at every n-th word, so a stretch of n words lies in one whole.
    """
    templates = ordered_templates(docs, notices, share).withColumnRenamed("words", "ordered")
    prefixes = [row["word"] for row in templates.select("word").distinct().collect()]
    places = docs.select("text_key", "words", F.posexplode("words").alias("place", "word")).where(F.col("word").isin(prefixes))
    turn = (F.col("place") / F.col("span")).cast("int")
    blocks = places.join(F.broadcast(templates), "word").select(
        "*", F.explode(F.when(turn > 0, F.array(turn - 1, turn)).otherwise(F.array(turn))).alias("block"))
    blocks = blocks.withColumn("text", F.slice("words", F.col("block") * F.col("span") + 1, F.col("span") * 2))
    long_enough = F.size("text") >= F.col("least")
    # The rarest shared word is joined as well, and from it on the block must have all the words it needs.
    enough_left = F.size(F.array_intersect("rest", "text")) >= F.col("least")
    shared = F.size(F.array_intersect("ordered", "text")) / F.size("ordered")
    return (
        blocks.where(long_enough).where(enough_left)
        .select("text_key", "template", "label", "block", shared.alias("containment")).distinct()
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  share: float = LEAST_SHARE) -> DataFrame:
    """``document, n_words, n_base, first_word, last_word, base_labels, labels, score``: one row per row of ``docs``.

    ``document`` holds the row as it came.  ``n_base`` counts the places of ``phrases``,
    ``first_word`` and ``last_word`` are the smallest and greatest word number at which
    one starts.  ``labels`` adds those of all contained ``notices``; both lists are
    sorted and distinct.  ``score`` is 1 with a phrase, else the best containment, else
    0.  A null or empty text has no words and no labels.  Repeated rows get equal
    results, and texts of any length are read whole.
    """
    checkpoint_root(docs.sparkSession)
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("document")
    read = docs.select(row, F.col("text"), text_words(F.col("text")).alias("words"))
    read = read.select("document", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "words")
    found = contained_notices(read.select("text_key", "words"), notices, share).groupBy("text_key").agg(
        F.collect_set("label").alias("notice_labels"), F.max("containment").alias("containment"))
    counted = phrase_places(read, phrases).select(
        "document", "text_key", F.size("words").cast("bigint").alias("n_words"), "n_base", "first_word", "last_word", "phrase_labels")
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    none = F.array().cast("array<string>")
    return counted.join(broadcast_if_small(found), "text_key", "left").select(
        "document", "n_words", "n_base", "first_word", "last_word", labels(F.col("phrase_labels")).alias("base_labels"),
        labels(F.concat("phrase_labels", F.coalesce("notice_labels", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
