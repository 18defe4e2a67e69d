"""Finding license phrases and notices in texts, with DataFrame functions only.

Every run of k words in every document is hashed and joined to the places where the known templates hold it.  A
match at document word i and template word j votes for the diagonal i - j, the word at which the template would
begin; it counts only if the word there is the template's, so a chance match of hashes is found out.  Diagonals that lie close together are
one copy in which a few words were added or left out.  The words that a copy shares with its template then tell whether
it is one: all words of a short phrase, most of a notice's.

Words are the runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters.  A null or wordless text
has no words and no labels.  Rows that repeat an id and a text get the same result each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table, text_key

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names of licenses, found only word for word: (label, words).
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Usual wording of license notices, found also with small changes: (label, words).
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]

PHRASE_WORDS, NOTICE_WORDS = 2, 4

#: Share of a notice's words that a copy must hold.  Notices that differ in one word share less than that.
COVERED = 0.7

#: How far apart the diagonals of one copy may lie.
NEIGHBOURS = 3


def _grams(words: Column, size: int) -> Column:
    """``(at, gram, word)`` for every word: the hash of the ``size`` words from there on, and the first of them."""
    return F.transform(words, lambda word, i: F.struct(i.alias("at"), F.xxhash64(
        F.lit(size), word, *[F.get(words, i + k) for k in range(1, size)]).alias("gram"), word.alias("word")))


def _templates(spark: SparkSession) -> DataFrame:
    """``(gram, expected, place, template, label, exact, n_words, size)`` for every word run of every template."""
    texts = [(i, label, text.split(" "), exact, PHRASE_WORDS if exact else NOTICE_WORDS)
             for i, (label, text, exact) in enumerate([(*p, True) for p in PHRASES] + [(*n, False) for n in NOTICES])]
    rows = spark.createDataFrame(texts, "template int, label string, words array<string>, exact boolean, size int")
    grams = F.when(F.col("exact"), _grams(F.col("words"), PHRASE_WORDS)).otherwise(_grams(F.col("words"), NOTICE_WORDS))
    return rows.withColumn("n_words", F.size("words")) \
        .select("template", "label", "exact", "n_words", "size", F.inline(grams).alias("place", "gram", "expected")) \
        .where("place <= n_words - size")


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per copy of a template: ``doc_id``, ``key`` (of the text), ``label``, ``exact`` (a phrase, word for
    word), ``start`` (its first word) and ``coverage`` (share of the template's words present)."""
    words = F.regexp_extract_all(_lower(F.col("text")), F.lit(WORD), F.lit(0))
    # The one-element array makes the words a variable of the function, so that each text is cut once.
    grams = F.flatten(F.transform(F.array(words), lambda w: F.concat(_grams(w, PHRASE_WORDS), _grams(w, NOTICE_WORDS))))
    runs = docs.select("doc_id", text_key("text").alias("key"), F.inline(grams).alias("at", "gram", "word"))
    copy = ["doc_id", "key", "template", "label", "exact", "n_words"]
    # The templates are a fixed list, so their table may go to every task.
    diagonals = runs.join(F.broadcast(_templates(docs.sparkSession)), "gram") \
        .where("word = expected") \
        .groupBy(*copy, (F.col("at") - F.col("place")).alias("diagonal")) \
        .agg(F.bit_or(F.expr("shiftleft(shiftleft(1L, size) - 1, place)")).alias("places"))
    along = W.partitionBy(*copy).orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS)
    return diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("copy", F.sum("apart").over(along)) \
        .groupBy(*copy, "copy").agg(F.min("diagonal").alias("start"), F.bit_or("places").alias("places")) \
        .withColumn("coverage", F.bit_count("places") / F.col("n_words")) \
        .where(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(COVERED)) \
        .select("doc_id", "key", "label", "exact", F.greatest("start", F.lit(0)).alias("start"), "coverage")


def _lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses named or quoted in each document, where they are named, and how complete the best copy is."""
    docs = read_table(spark, folder, "documents")
    named = F.when(F.col("exact"), F.col("start")).cast("long")
    labels = lambda of: F.array_join(F.array_sort(F.collect_set(of)), ",")
    found = find_licenses(docs).groupBy(F.col("doc_id").alias("id"), "key").agg(
        F.count(named).alias("n_base"), F.min(named).alias("first_word"), F.max(named).alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), labels("label").alias("labels"),
        F.max("coverage").alias("score"))
    counted = docs.select("doc_id", text_key("text").alias("doc_key"),
                          F.regexp_count(_lower(F.col("text")), F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(found, counted["doc_id"].eqNullSafe(found["id"]) & (counted["doc_key"] == found["key"]), "left") \
        .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
                F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                F.coalesce("score", F.lit(0.0)).alias("score"))
