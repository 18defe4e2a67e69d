"""Finding and removing benchmark passages in training documents.

The benchmark's word windows (ten consecutive words; an item with fewer words is one window of its own
length) form a hash set that every task holds.  Each document is scanned window by window against the set, and
every hit is confirmed word by word, so hash collisions never count.

Words are the runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters; everything else
separates them.  A null or wordless text has no words and no hits, and an item without words is never found.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table, stored, text_key

#: Characters of benchmark text whose windows one hash set holds; larger benchmarks are scanned in several sets.
SET_CHARS = 16_000_000

#: Upper case to lower case; every other ASCII byte that is no letter or digit to a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                    for b in range(256))

SCAN_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: int, end: int>>"


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class WindowSet:
    """All windows of one length, sorted by hash, with the items each occurs in."""

    length: int
    hashes: np.ndarray
    words: np.ndarray
    items: list[list[str]]


@dataclass
class BenchmarkIndex:
    """A hash set of benchmark windows over the benchmark's own vocabulary (word number 0: any other word)."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray
    windows: list[WindowSet]

    @classmethod
    def build(cls, items: list[tuple[str, str | None]], window: int = 10, seed: int = 7) -> "BenchmarkIndex":
        vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item_id, text in items:
            numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            length = min(window, len(numbers))
            for i in range(len(numbers) - length + 1 if length else 0):
                found.setdefault(length, {}).setdefault(tuple(numbers[i:i + length]), set()).add(item_id)
        codes = np.random.default_rng(seed).integers(1, 2**63, (window, len(vocabulary) + 1), dtype=np.uint64)
        sets = []
        for length, by_words in sorted(found.items()):
            words = np.array(list(by_words), dtype=np.int64)
            hashes = _hash(codes, words)
            if len(np.unique(hashes)) < len(hashes):
                return cls.build(items, window, seed + 1)
            order = np.argsort(hashes)
            owners = [sorted(x) for x in by_words.values()]
            sets.append(WindowSet(length, hashes[order], words[order], [owners[i] for i in order]))
        return cls(vocabulary, codes, sets)

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[dict[str, int]]]:
        """Number of words, words inside hits, items found, and the hit word spans."""
        words = words_of(text)
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        known = np.concatenate(([0], np.cumsum(numbers > 0)))
        edges = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        for s in self.windows:
            if len(words) < s.length:
                continue
            starts = np.flatnonzero(known[s.length:] - known[:-s.length] == s.length)
            if not len(starts):
                continue
            grams = numbers[starts[:, None] + np.arange(s.length)]
            hashes = _hash(self.codes, grams)
            at = np.minimum(np.searchsorted(s.hashes, hashes), len(s.hashes) - 1)
            hit = (s.hashes[at] == hashes) & (s.words[at] == grams).all(axis=1)
            np.add.at(edges, starts[hit], 1)
            np.add.at(edges, starts[hit] + s.length, -1)
            for i in np.unique(at[hit]):
                items.update(s.items[i])
        if not items:
            return len(words), 0, [], []
        inside = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
        bounds = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
        return (len(words), int(inside.sum()), sorted(items),
                [{"start": int(a), "end": int(b)} for a, b in bounds])


def _hash(codes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Sum of each word's random code for its place in the window."""
    return sum(codes[place][grams[:, place]] for place in range(grams.shape[1]))


def _scanner(spark: SparkSession, items: list[tuple[str, str | None]], window: int):
    index = spark.sparkContext.broadcast(BenchmarkIndex.build(items, window))

    @F.pandas_udf(SCAN_SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.scan(t) for t in texts], columns=["n_words", "n_hit", "item_ids", "spans"])

    return scan


def scan_column(benchmark: DataFrame, text: Column, window: int = 10) -> Column | None:
    """The scan of ``text`` as one struct column, or None where the benchmark needs more than one hash set."""
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if total > SET_CHARS:
        return None
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0).collect()
    return _scanner(benchmark.sparkSession, [(r[0] or "", r[1]) for r in rows], window)(text)


def scan_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark window),
    ``item_ids`` (items with a window in the text, sorted as text) and ``spans`` (hit word ranges, end exclusive).

    Only ``doc_id`` and ``text`` are read; other columns may have any name.  An item without an id counts
    under the empty id.  A benchmark beyond ``SET_CHARS`` characters is scanned in several sets, one after
    another, and their hits are merged.
    """
    column = scan_column(benchmark, F.col("text"), window)
    if column is not None:
        return docs.select("doc_id", column.alias("scan")).select("doc_id", "scan.*")
    merged = _scan_in_sets(docs, benchmark, window)
    return merged.select("doc_id", "n_words", "n_hit", "item_ids", "spans", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def _scan_in_sets(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The scan with one row for all equal rows of ``docs``, its ``key`` of the text, and ``copies``, their number."""
    keyed = benchmark.select("item_id", "text", F.length("text").alias("size")).where("size > 0")
    total = keyed.agg(F.sum("size")).first()[0]
    sets = -(-2 * total // SET_CHARS)
    parts = []
    for part in range(sets):
        rows = keyed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == part) \
            .select(F.col("item_id").cast("string"), "text").collect()
        scan = _scanner(docs.sparkSession, [(r[0] or "", r[1]) for r in rows], window)
        parts.append(stored(docs.select("doc_id", text_key("text").alias("key"), scan("text").alias("scan"))
                            .select("doc_id", "key", "scan.*"), "decontamination"))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("doc_id", "key").agg(
        (F.count("*") / sets).cast("int").alias("copies"),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        _merge_spans(F.array_sort(F.flatten(F.collect_set("spans")))).alias("spans"),
    ).select("doc_id", "key", "copies", "n_words",
             F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
             "item_ids", "spans")


def _merge_spans(spans: Column) -> Column:
    """Overlapping or touching ranges of a sorted list, joined."""
    empty = F.array().cast("array<struct<start: int, end: int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, empty, add)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with their columns as they are."""
    column = scan_column(benchmark, F.col("text"), window)
    if column is not None:
        return docs.where(column["n_hit"] == 0)
    dirty = _scan_in_sets(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("dirty_id"), F.col("key").alias("dirty_key"))
    return docs.join(dirty, docs["doc_id"].eqNullSafe(dirty["dirty_id"]) & (text_key("text") == dirty["dirty_key"]), "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and of how many items."""
    found = scan_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")
