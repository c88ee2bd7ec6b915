"""License notices by diagonal voting.

Every rolling window of words is joined, by hash, to the same windows of known
notices. A notice that stands in a text gives many hits with the same offset
between text and notice, a diagonal; hits are counted per diagonal, diagonals
that lie next to each other are merged (a word was added or lost), and a merged
span is a notice if it covers enough of it. Fixed phrases are found besides.

Null texts count as empty. Texts are scanned whole. Repeated rows give repeated
results. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidewater.llm.columns import bound, plain_words, windows

#: Phrases that mark a license wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual short notices of common licenses.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)

GRAM = (0, 1, 2)


def _phrase_places(words: Column) -> Column:
    """Places of all fixed phrases as (label, word), looked for only in texts that hold one."""
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def phrase_places(spaced: Column, phrase: str, label: str) -> Column:
        size = len(phrase.split())
        at = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_join(F.slice(words, i + 1, size), " ") == phrase)
        found = F.transform(at, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("word")))
        return F.when(spaced.contains(f" {phrase} "), found)

    def places(spaced: Column) -> Column:
        return F.flatten(F.filter(F.array(*(phrase_places(spaced, *p) for p in PHRASES.items())), lambda x: x.isNotNull()))

    return bound(joined, places)


def phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_words`` and the fixed phrases' ``places``, each a label and a word's number."""
    found = bound(plain_words(F.col(text_col)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _phrase_places(w).alias("places")))
    return docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"), found.alias("f")).select(id_col, "text_hash", "f.*")


def notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.6, shift: int = 2,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of known notices: document, ``label``, first and last word and the ``covered`` share of the notice.

    ``least`` is the share of a notice's windows that must be found; diagonals
    up to ``shift`` apart are merged. Rows that repeat a document count once.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "notice int, label string, notice_text string")
    table = table.select("notice", "label", F.explode(windows(plain_words(F.col("notice_text")), GRAM)).alias("w"))
    table = table.select("notice", "label", F.col("w.h").alias("h"), F.col("w.at").alias("notice_word"),
                         F.count("*").over(W.partitionBy("notice")).alias("windows"))
    grams = bound(plain_words(F.col(text_col)), lambda w: windows(w, GRAM))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.explode(grams).alias("g"))
    # The notices are the argument's own few texts.
    hits = rows.join(F.broadcast(table), F.col("g.h") == F.col("h")).select(
        "id", "text_hash", "notice", "label", "windows", "notice_word", F.col("g.at").alias("word"))
    hits = hits.distinct().withColumn("diagonal", F.col("word") - F.col("notice_word"))
    votes = hits.groupBy("id", "text_hash", "notice", "label", "windows", "diagonal").agg(
        F.count("*").alias("votes"), F.min("word").alias("first_word"), F.max("word").alias("last_word"))
    by = W.partitionBy("id", "text_hash", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(by) > shift).cast("int"), F.lit(1))
    merged = votes.withColumn("apart", apart).withColumn("span", F.sum("apart").over(by))
    spans = merged.groupBy("id", "text_hash", "notice", "label", "windows", "span").agg(
        F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"), (F.max("last_word") + len(GRAM) - 1).alias("last_word"))
    covered = F.least(F.lit(1.0), F.col("votes") / F.col("windows"))
    return spans.withColumn("covered", covered).where(F.col("covered") >= least).select(
        F.col("id").alias(id_col), "text_hash", "label", "first_word", "last_word", "covered")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, phrase ``places``, all ``labels`` found and the ``score`` of the surest one."""
    spans = notices(docs, id_col=id_col, text_col=text_col).groupBy(F.col(id_col).alias("id"), F.col("text_hash").alias("hash")).agg(
        F.collect_set("label").alias("notice_labels"), F.max("covered").alias("covered"))
    rows = phrases(docs, id_col, text_col)
    rows = rows.join(spans, rows[id_col].eqNullSafe(spans["id"]) & (rows["text_hash"] == spans["hash"]), "left")
    named = F.transform("places", lambda p: p.label)
    none = F.array().cast("array<string>")
    return rows.select(
        id_col, "n_words", "places", F.array_sort(F.array_union(named, F.coalesce("notice_labels", none))).alias("labels"),
        F.greatest(F.when(F.size("places") > 0, 1.0).otherwise(0.0), F.coalesce("covered", F.lit(0.0))).alias("score"))
