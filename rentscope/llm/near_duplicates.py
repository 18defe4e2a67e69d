"""Grouping documents whose texts are near copies of one another.

A document's set holds its distinct runs of five words.  Two documents are linked when their sets overlap by three
quarters or more (shared runs over all runs).  Linked documents, directly or over others, form one group.

1. Documents with equal sets are taken together; one set stands for all copies.
2. Each set gets a MinHash signature of ``CHUNKS * CHUNK`` slots of 16 bits.  Two signatures that differ in fewer than
   ``2 * CHUNKS`` slots agree, by the pigeonhole principle, in some chunk but for one slot at most.  So each chunk is
   indexed once with every slot left out, and every pair within that distance meets under some key.  At an overlap of
   0.75 a pair misses all keys once in 20,000 times.
3. The smallest set under a key is the key's hub, and all that meet a hub are its party.  Each member is compared with
   the hub, and those not linked to it with the whole party, in blocks.  All comparisons use the full sets.  A block
   returns no more links than join its members, so a party of many copies never becomes all its pairs.

Words are runs of characters other than ASCII white space, A-Z in lower case.  Fewer than five words count as one run.
Null, empty and blank texts have an empty set and are linked with nothing.  Rows may repeat ids or texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from rentscope.llm.components import connected_components
from rentscope.llm.tables import read_table, stored, text_key
from rentscope.llm.word_hashes import WordHasher, mix

SHINGLE_WORDS = 5

#: Least share of common runs, in percent.
OVERLAP = 75

CHUNKS, CHUNK = 10, 5

#: Members of a party compared in one task call.
BLOCK = 1_000

_random = np.random.default_rng(3)
_PLACES = np.cumprod(np.full(SHINGLE_WORDS, 0xD6E8FEB86659FD93, np.uint64), dtype=np.uint64)
_FACTORS = _random.integers(0, 2**31, (CHUNKS * CHUNK, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (CHUNKS * CHUNK, 1)).astype(np.uint32)
_SLOT_CODES = _random.integers(1, 2**63, CHUNKS * CHUNK, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word runs."""
    for words, counts in WordHasher().hash_groups(texts):
        for part in np.split(words, np.cumsum(counts)[:-1]):
            size = min(SHINGLE_WORDS, len(part))
            runs = sum((part[i:len(part) - size + 1 + i] * _PLACES[i] for i in range(size)), np.empty(0, np.uint64) if not size else np.uint64(size))
            yield np.unique(mix(runs))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the signature's hash functions over a set, cut to 16 bits."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(high), 20_000):
        least = np.minimum(least, (high[i:i + 20_000] * _FACTORS + _SHIFTS).min(axis=1))
    return least & np.uint32(0xFFFF)


def index_keys(slots: np.ndarray) -> np.ndarray:
    """One key for each chunk and each slot of it that may differ."""
    coded = mix((slots.astype(np.uint64) + np.uint64(1)) * _SLOT_CODES).reshape(CHUNKS, CHUNK)
    return mix(coded.sum(axis=1, dtype=np.uint64)[:, None] - coded + np.arange(CHUNKS * CHUNK, dtype=np.uint64).reshape(CHUNKS, CHUNK)).ravel()


@F.pandas_udf(StructType().add("n_shingles", LongType()).add("set_id", LongType()).add("keys", ArrayType(LongType())))
def _signed(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for s in shingle_sets(texts):
        set_id = mix(np.sum(mix(s ^ np.uint64(len(s))), dtype=np.uint64, keepdims=True)).view(np.int64)[0]
        rows.append((len(s), set_id, index_keys(signature(s)).view(np.int64) if len(s) else []))
    return pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys"])


@F.pandas_udf(ArrayType(LongType()))
def _shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([s.view(np.int64) for s in shingle_sets(texts)], dtype=object)


def spanning_links(party: pd.DataFrame) -> pd.DataFrame:
    """Links that join the rows of a block as all their links would.

    Rows that ask are compared with every row; those ``linked`` to the hub are known to belong together."""
    party = party.sort_values("asks", ascending=False, kind="stable").drop_duplicates("set_id")
    sizes = party["shingles"].map(len).to_numpy()
    starts = np.cumsum(sizes) - sizes
    _, runs = np.unique(np.concatenate(party["shingles"].to_numpy()), return_inverse=True)
    ids = party["set_id"].to_numpy()
    group = np.where(party["linked"], -1, np.arange(len(party)))
    marked = np.zeros(runs.max() + 1, np.int64)
    links = []
    for i in np.flatnonzero(party["asks"]):
        own = runs[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[runs], starts)
        marked[own] = 0
        near = np.flatnonzero((100 * common >= OVERLAP * (sizes + sizes[i] - common)) & (group != group[i]))
        joined, first = np.unique(group[near], return_index=True)
        links += [(ids[i], ids[j]) for j in near[first]]
        group[np.isin(group, joined)] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _party_links(sets: DataFrame, parties: DataFrame) -> DataFrame:
    """Verified links ``a``, ``b`` among the members of each hub's party."""
    hubs = sets.select(F.col("set_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    a, b, common = F.size("shingles"), F.size("hub_shingles"), F.size(F.array_intersect("shingles", "hub_shingles"))
    compared = stored(parties.join(sets, "set_id").join(hubs, "hub").select(
        "hub", "set_id", (100 * common >= OVERLAP * (a + b - common)).alias("linked")), "near-duplicates")
    # Where only one member besides the hub came, all is compared.
    open_parties = compared.groupBy("hub").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members"),
        F.ceil(F.count_if(~F.col("linked")) / BLOCK).cast("int").alias("asking_blocks")) \
        .where("members > 2 and asking_blocks > 0")
    members = compared.join(open_parties, "hub").join(sets, "set_id")
    place = lambda blocks: F.pmod(F.xxhash64("set_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    calls = F.transform(every("asking_blocks"), lambda k: F.struct(
        place("blocks").alias("block"), k.alias("asking_block"), F.lit(False).alias("asks")))
    asking = F.transform(every("blocks"), lambda k: F.struct(
        k.alias("block"), place("asking_blocks").alias("asking_block"), F.lit(True).alias("asks")))
    dealt = members.select("hub", "set_id", "shingles", "linked",
                           F.inline(F.when(F.col("linked"), calls).otherwise(F.concat(calls, asking))))
    found = dealt.groupBy("hub", "block", "asking_block").applyInPandas(spanning_links, "a long, b long")
    return compared.where("linked").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).union(found)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, the smallest id in its
    group, and ``kept``, whether the row stays for its group.  Of several texts under the smallest id one stays; an id
    is smaller than none.  Only ``doc_id`` and ``text`` are read; other columns may have any name."""
    signed = stored(docs.select("doc_id", text_key("text").alias("text_key"), _signed("text").alias("s"))
                    .select("doc_id", "text_key", "s.*"), "near-duplicates")
    distinct = signed.where("n_shingles > 0").groupBy("set_id")
    first = distinct.agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("row"))
    keyed = distinct.agg(F.first("keys").alias("keys")).select("set_id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    parties = stored(keyed.join(hubs, "key").select("hub", "set_id").distinct(), "near-duplicates")
    wanted = parties.select("set_id").distinct().join(first, "set_id").select("set_id", "row.doc_id", "row.text_key")
    texts = docs.select(F.col("doc_id").alias("id"), "text", text_key("text").alias("key"))
    sets = stored(texts.join(wanted, texts["id"].eqNullSafe(wanted["doc_id"]) & (texts["key"] == wanted["text_key"]))
                  .select("set_id", _shingles("text").alias("shingles"))
                  .groupBy("set_id").agg(F.first("shingles").alias("shingles")), "near-duplicates")
    groups = connected_components(_party_links(sets, parties)).withColumnRenamed("node", "set_id")
    labelled = first.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min("row").alias("stays"))
    members = labelled.join(smallest, "component").select("set_id", "stays")
    stays = F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("text_key") == F.col("stays.text_key"))
    return signed.drop("keys").join(members, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("stays.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("n_shingles") == 0) | stays).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id, and all rows without words; columns as they are."""
    kept = near_duplicate_groups(docs).where("kept and n_shingles > 0") \
        .select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_key("text") == kept["kept_key"])
    has_words = F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).union(docs.where(~has_words))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and which document stays for it."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")
