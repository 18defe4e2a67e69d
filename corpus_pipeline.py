"""Preparing documents for training: from raw texts to token ids.

Each stage takes the session, the documents that the stage before kept and the folder of the other tables.  All stages but
the last return documents with their columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.credentials import mask_spans, secret_spans
from rentscope.llm.decontamination import remove_contaminated
from rentscope.llm.near_duplicates import drop_near_duplicates
from rentscope.llm.quality import keep_good
from rentscope.llm.tables import read_table, stored
from rentscope.llm.word_bpe import encode_column, vocabulary_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, as the labels mark it."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` counted anew where texts changed.

    Null and empty texts stay as they are; equal rows stay equal.
    """
    spans = secret_spans(F.col("text"))
    # Longer than any name in the table, so it can't clash with one.
    name = "masked" + "_" * max(map(len, docs.columns))
    masked = docs.select("*", F.struct(F.size(spans) > 0, mask_spans(F.col("text"), spans)).alias(name))
    new = {"text": F.col(f"{name}.col2"), "n_chars": F.when(F.col(f"{name}.col1"), F.length(f"{name}.col2")).otherwise(F.col("n_chars"))}
    return masked.select(*[new[c].cast(kind).alias(c) if c in new else F.col(c) for c, kind in docs.dtypes])


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers, and their number."""
    return docs.select("doc_id", "lang", "source", encode_column(F.col("text"), vocabulary_path()).alias("ids")) \
        .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
