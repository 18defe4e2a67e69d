"""Identifying the language of texts by compression.

For each language a raw-content zstandard dictionary is cut from labelled texts.  A text is compressed, block by
block, with every dictionary; the language whose dictionary makes it smallest is the one it is most like.  Where
the runner-up comes close, the answer is not to be relied on and is marked so.

A null text, or one without any letter, is ``und`` with score 0.  Of equal sizes the first language in alphabetical
order wins.  Without any labelled text every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import in_fold, read_table, stored, text_key

UNDETERMINED = "und"

#: The dictionaries are cut from about this many labelled texts a language: a passage of this many characters from
#: anywhere in each text, and this many bytes in all.
SAMPLE_TEXTS, PASSAGE, DICTIONARY_BYTES = 256, 1_024, 262_144

#: Languages whose dictionaries a task holds at a time; more are tried in several sets, one after another.
LANGUAGES = 200

#: Bytes of text compressed at a time, so that a long text is judged by the dictionaries and not by itself.
BLOCK_BYTES = 4_096

#: Share by which the best language must beat the next for the answer to be accepted.
MARGIN = 0.02

def language_dictionaries(labelled: DataFrame) -> Iterator[dict[str, bytes]]:
    """Dictionary content per language from the non-null ``lang`` and ``text`` of ``labelled``, in sets of ``LANGUAGES``.

    Texts and the places of their passages are drawn by a hash of the text, so they depend neither on the order of rows
    nor on partitions, and no heading that many texts share fills the dictionary.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and length(text) > 0")
    sizes = [(r[0], r[1]) for r in labelled.groupBy("lang").count().orderBy("lang").collect()]
    buckets = 1 << 30
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    for i in range(0, len(sizes), LANGUAGES):
        shares = F.create_map(*[F.lit(x) for lang, n in sizes[i:i + LANGUAGES] for x in (lang, min(buckets, 2 * SAMPLE_TEXTS * buckets // n))])
        drawn = labelled.withColumn("draw", F.xxhash64("text")).where(F.pmod("draw", F.lit(buckets)) < F.try_element_at(shares, F.col("lang")))
        # About twice the wanted number is left for each language, whatever the size of the table.
        sample = drawn.select("lang", "draw", F.substring("text", place, PASSAGE).alias("text")).distinct() \
            .groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(F.struct("draw", "text"))), 1, SAMPLE_TEXTS)["text"].alias("texts"))
        yield {r.lang: "\n".join(r.texts).encode()[-DICTIONARY_BYTES:] for r in sample.collect()}


class LanguageModel:
    """Compressors of all languages."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False)

    def nearest(self, text: str | None) -> list[dict[str, int | str]]:
        """The two languages that make the text smallest, with its size; none for a text without letters."""
        if not any(map(str.isalpha, text or "")):
            return []
        data = text.encode("utf-8", "replace")
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.compressors.items())
        return [{"size": size, "lang": lang} for size, lang in sizes[:2]]


def nearest_column(spark: SparkSession, text: Column, dictionaries: dict[str, bytes]) -> Column:
    """The two languages nearest to ``text`` as ``array<struct<size, lang>>``."""
    content = spark.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("array<struct<size: long, lang: string>>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = LanguageModel(content.value)
        for texts in batches:
            yield pd.Series([model.nearest(t) for t in texts], dtype=object)

    return nearest(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` (the lead over the next language, 0 to 1) and ``accepted`` (whether that lead is
    wide enough) for every row of ``docs``, learned from ``labelled``."""
    sets = language_dictionaries(labelled)
    first, second = next(sets, {}), next(sets, None)
    near = lambda dictionaries: nearest_column(docs.sparkSession, F.col("text"), dictionaries).alias("near")
    if second is None:
        found = docs.select("doc_id", near(first))
    else:
        parts = [stored(docs.select("doc_id", text_key("text").alias("key"), near(d)), "languages") for d in chain([first, second], sets)]
        # Equal rows are merged with one another and then dealt out again.
        found = reduce(DataFrame.union, parts).groupBy("doc_id", "key").agg(
            F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_set("near")))), 1, 2).alias("near"), (F.count("*") / len(parts)).cast("int").alias("copies")) \
            .select("doc_id", "near", F.explode(F.sequence(F.lit(1), "copies")))
    best, following = F.get("near", F.lit(0)), F.get("near", F.lit(1))
    lead = F.coalesce(1 - best["size"] / F.coalesce(following["size"], 2 * best["size"]), F.lit(0.0))
    return found.select("doc_id", F.coalesce(best["lang"], F.lit(UNDETERMINED)).alias("lang"), lead.alias("score"),
                        (best.isNotNull() & (lead >= MARGIN)).alias("accepted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, docs.where(~in_fold("doc_id", 5, 0))).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")
