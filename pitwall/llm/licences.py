"""Finding licence notices in documents with DataFrame functions only.

Short phrases are located word by word. Whole notices may be reworded or cut, so
they are found by an exact set-similarity join: the words of each notice are ordered
from rare to common by the documents that hold them, and a block that holds
enough of a notice must hold one of its first few words. Only blocks around
such a word are looked at; those with too few different words are left out, and the rest
is compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.exact_dedup import LOWER, UPPER
from pitwall.llm.rows import KEYS, texts
from pitwall.session import checkpoint_dir

PHRASES = {"apache": "apache license", "cc-by": "cc by", "gpl": "gnu general public license", "mit": "mit license"}

# Standard notices in lower case, without punctuation.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0 the license you may not use this file "
                  "except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met",
    "cc-by-4.0": "this work is licensed under a creative commons attribution 4 0 international license",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms "
                  "of the gnu general public license as published by the free software foundation",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this "
                  "software and associated documentation files",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
CONTAINMENT = 0.8


def _spaces(value: Column) -> Column:
    return F.length(value) - F.length(F.replace(value, F.lit(" "), F.lit("")))


def _phrase(phrase: str, n_words: Column) -> Column:
    """How often a phrase stands in ``line`` (words between single spaces), and its first and last place."""
    line, mark = F.col("line"), f" {phrase} "
    after = _spaces(F.substring_index(line, mark, -1))
    return F.when(F.contains(line, F.lit(mark)), F.struct(
        F.regexp_count(line, F.lit(f" {phrase}(?= )")).cast("long").alias("n"),
        _spaces(F.substring_index(line, mark, 1)).cast("long").alias("first"),
        (n_words - after - len(phrase.split())).cast("long").alias("last")))


def _notice_blocks(words: DataFrame, notices: dict[str, str], containment: float) -> DataFrame:
    """``labels`` and ``best`` containment per key of every block that holds enough of a notice."""
    vocabulary = sorted({word for notice in notices.values() for word in notice.split()})
    held = words.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word"))
    # one count for each word of the notices
    known = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    lookups = []
    for label, notice in notices.items():
        ordered = sorted(set(notice.split()), key=lambda word: (known.get(word, 0), word))
        needed = math.ceil(containment * len(ordered))
        lookups += [(word, label, needed, len(notice.split()), ordered)
                    for word in ordered[:len(ordered) - needed + 1]]
    table = F.broadcast(words.sparkSession.createDataFrame(
        lookups, "word string, label string, needed int, width int, notice array<string>"))
    rare = F.lit(sorted({row[0] for row in lookups}))
    # each place carries only the words that its blocks can reach, however long the text is
    reach = 2 * max((row[3] for row in lookups), default=1)

    def place(word: Column, at: Column) -> Column:
        return F.struct(word.alias("word"), at.alias("at"), F.greatest(at - reach, F.lit(0)).alias("from"))

    places = F.transform(
        F.filter(F.transform("words", place), lambda p: F.array_contains(rare, p["word"])),
        lambda p: p.withField("words", F.slice("words", p["from"] + 1, F.lit(2 * reach))))
    near = (words.filter(F.arrays_overlap("words", rare)).select(*KEYS, F.explode(places).alias("p"))
            .select(*KEYS, "p.*").join(table, "word"))
    # blocks are two notices wide and overlap by one, so every stretch of a notice's width is inside one
    step = F.floor(F.col("at") / F.col("width")).cast("int")
    blocks = near.select(*KEYS, "label", "needed", "notice", F.explode(F.array(step - 1, step)).alias("b"),
                         "width", "from", "words").filter("b >= 0")
    block = F.array_distinct(F.slice("words", F.col("b") * F.col("width") - F.col("from") + 1, 2 * F.col("width")))
    shared = F.size(F.array_intersect("block", "notice"))
    return (blocks.withColumn("block", block)
            .filter(F.size("block") >= F.col("needed"))
            .withColumn("shared", shared).filter("shared >= needed")
            .groupBy(*KEYS).agg(F.collect_set("label").alias("found"),
                                F.max(F.col("shared") / F.size("notice")).alias("best")))


def licence_scan(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                 containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices of every text.

    Words are runs of digits, letters (A-Z in lower case) and non-ASCII
    characters. Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their first and last start; null without one),
    ``base_labels`` and ``labels`` (with the notices) as sorted lists joined by commas, and
    ``score``: 1 with a phrase, else the largest part of a notice found, or 0. Null and
    empty texts have no words; repeated rows are all returned; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    plain = F.trim(F.regexp_replace(F.translate("text", UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    rows = texts(docs).select("doc_id", *KEYS, F.concat(F.lit(" "), plain, F.lit(" ")).alias("line"))
    n_words = F.when(F.col("line") == "  ", F.lit(0)).otherwise(_spaces(F.col("line")) - 1)
    hits = F.filter(F.array(*[F.struct(F.lit(label).alias("label"), _phrase(phrase, F.col("n_words")).alias("at"))
                              for label, phrase in phrases.items()]), lambda hit: hit["at"].isNotNull())
    base = (rows.withColumn("n_words", n_words.cast("long"))
            .select("doc_id", *KEYS, "n_words", hits.alias("hits")))
    words = rows.select(*KEYS, F.split(F.trim("line"), " ").alias("words"))
    found = _notice_blocks(words, notices, containment)
    labels = F.coalesce("hits.label", F.array().cast("array<string>"))
    more = F.coalesce("found", F.array().cast("array<string>"))
    some = F.size("hits") > 0
    return base.join(found, KEYS, "left").select(
        "doc_id", "n_words",
        F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["at"]["n"]).alias("n_base"),
        F.array_min(F.transform("hits", lambda hit: hit["at"]["first"])).alias("first_word"),
        F.array_max(F.transform("hits", lambda hit: hit["at"]["last"])).alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, more)), ",").alias("labels"),
        F.when(some, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
