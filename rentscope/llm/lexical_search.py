"""Ranking documents by the terms that they share with a query, best first.

A document's score is the sum, over the query's distinct terms, of the term's weight (rarer terms weigh more) times its
impact in the document, which grows with its occurrences and falls with the document's length.  Documents are searched in
blocks.  For each term a block has a posting list with a sparse table over it, which gives the largest impact in any
range of documents at once.  The sum of these maxima bounds all scores in a range.  The search takes the ranges with the
highest bounds first, splits each at the document with the largest single contribution, scores that document exactly and
bounds what lies to its left and right, until no range can hold one of the best documents any more.

Terms are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters.  A null or wordless text has none: such
a document is never found and doesn't count, and such a query finds nothing.  Rows of one item are one query; rows of
``documents`` that share an id are documents of their own.  Equal scores go by the smaller id, nulls first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table, stored

#: Characters of query text whose terms are looked up at once; more queries are answered in several sets.
SET_CHARS = 4_000_000

#: Most postings and documents in a block, and ranges that are split in one step.
BLOCK_POSTINGS, BLOCK_DOCS, SPLITS = 1_000_000, 10_000, 64

#: Documents that one task searches.
TASK_DOCS = 20_000

#: Parts of a hundred by which a document's length counts: nine tenths follow the length, one tenth is fixed.
LENGTH_SHARE = 90

_NO_ID = -2**63

_TERMS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def text_terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return text.translate(_TERMS).split()


def document_postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms``, and the numbered terms in the document with their occurrences, for documents with terms."""
    numbered = docs.sparkSession.sparkContext.broadcast(numbers)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbered.value.get
        for batch in batches:
            rows, lengths, terms, counts = [], [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary())):
                words = text_terms(text.as_py()) if text.is_valid else ()
                if words:
                    known, n = np.unique(np.fromiter(map(number, words, repeat(-1)), np.int32, len(words)), return_counts=True)
                    first = int(known[0] < 0)
                    rows.append(row)
                    lengths.append(len(words))
                    terms.append(known[first:])
                    counts.append(n[first:])
            ends = np.cumsum([0, *map(len, terms)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int32))
                     for parts in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        look_up, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class PostingBlock:
    """The posting lists of some documents, one behind the other, with a sparse table over their impacts."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        """``sizes``: postings of each document; ``lengths``: what each document's length counts for, in hundredths."""
        order = np.argsort(doc_ids, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.doc_ids, self.n = doc_ids[order], len(order)
        doc = np.repeat(place, sizes)
        keys = terms.astype(np.int64) * self.n + doc
        impacts = 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 8 * np.repeat(lengths, sizes))
        by_key = np.argsort(keys)
        self.keys, self.impacts = np.append(keys[by_key], -1), np.append(impacts[by_key], 0)
        # Row j: where the largest impact of the 2**j postings from each place on stands.
        longest = int(np.bincount(terms).max(initial=1))
        self.tables = np.zeros((longest.bit_length(), len(self.keys)), np.int32)
        self.tables[0] = np.arange(len(self.keys))
        for level in range(1, len(self.tables)):
            half = 2 ** (level - 1)
            one, other = self.tables[level - 1, :-half], self.tables[level - 1, half:]
            self.tables[level, :-half] = np.where(self.impacts[one] >= self.impacts[other], one, other)

    def _at(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The place of each document (row) in each term's list (column), or of the next one there."""
        return np.searchsorted(self.keys[:-1], terms * self.n + docs[:, None])

    def bounds(self, terms: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range of documents, a bound on the scores there and the document that adds most to it."""
        start, end = self._at(terms, low), self._at(terms, high)
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        one, other = self.tables[level, start], self.tables[level, np.maximum(end - (1 << level), 0)]
        top = np.where(self.impacts[one] >= self.impacts[other], one, other)
        most = np.where(end > start, weights * self.impacts[top], 0)
        return most.sum(axis=1), self.keys[top[np.arange(len(low)), most.argmax(axis=1)]] % self.n

    def scores(self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
        at = self._at(terms, docs)
        return np.where(self.keys[at] == terms * self.n + docs[:, None], weights * self.impacts[at], 0).sum(axis=1)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids of at most ``k`` documents, best first) with better ones from this block."""
        low, high = np.array([0]), np.array([self.n])
        bound, split = self.bounds(terms, weights, low, high)
        while True:
            scores, ids = best
            full = len(ids) == k
            floor, last = (scores[-1], ids[-1]) if full else (1, 0)
            # With a score equal to the last one's, only documents with a smaller id can still get in.
            open_ = (bound > floor) | (bound == floor) & (not full or self.doc_ids[low] < last)
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if not len(low):
                return best
            first = np.argsort(-bound, kind="stable")
            now, later = first[:SPLITS], first[SPLITS:]
            found = self.scores(terms, weights, split[now])
            scores, ids = np.append(scores, found[found > 0]), np.append(ids, self.doc_ids[split[now]][found > 0])
            top = np.lexsort((ids, -scores))[:k]
            best = scores[top], ids[top]
            new_low, new_high = np.append(low[now], split[now] + 1), np.append(split[now], high[now])
            some = new_low < new_high
            new_low, new_high = new_low[some], new_high[some]
            new_bound, new_split = self.bounds(terms, weights, new_low, new_high)
            low, high = np.append(low[later], new_low), np.append(high[later], new_high)
            bound, split = np.append(bound[later], new_bound), np.append(split[later], new_split)


def _blocks(batch: pa.RecordBatch, length_share: tuple[int, int]) -> Iterator[PostingBlock]:
    """A batch of postings in blocks of bounded size; one document is never divided."""
    n_docs, n_terms = length_share
    ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
    lengths = 100 - LENGTH_SHARE + np.array([LENGTH_SHARE * n * n_docs // n_terms for n in batch["n_terms"].to_pylist()], np.int64)
    ends = np.concatenate(([0], np.cumsum(batch["terms"].value_lengths().to_numpy())))
    terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
    start = 0
    while start < len(ids):
        stop = max(start + 1, min(start + BLOCK_DOCS, int(np.searchsorted(ends, ends[start] + BLOCK_POSTINGS, "right")) - 1))
        inside = slice(ends[start], ends[stop])
        yield PostingBlock(ids[start:stop], np.diff(ends[start:stop + 1]), terms[inside], counts[inside], lengths[start:stop])
        start = stop


def _search_set(docs: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    postings = stored(document_postings(docs, numbers), "lexical_search")
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n_terms")).first()
    # One row for each term of the queries.
    frequency = dict(map(tuple, postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in frequency.items()}
    queries = []
    for item_id, words in items.items():
        terms = sorted(numbers[w] for w in words if numbers[w] in weight)
        if terms:
            queries.append((item_id, np.array(terms), np.array([weight[t] for t in terms])))
    asked = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked.value]
        for batch in batches:
            for block in _blocks(batch, (n_docs, n_terms)):
                best = [block.search(terms, weights, k, b) for (_, terms, weights), b in zip(asked.value, best)]
        for (item_id, _, _), (scores, ids) in zip(asked.value, best):
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(ids), pa.int64()), pa.array(ids, pa.int64(), mask=ids == _NO_ID),
                                              pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    # Postings are small, but searching them takes long: their number decides how many tasks share the work.
    return postings.repartition(-(-n_docs // TASK_DOCS) or 1).mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents with a score above 0 for each item.

    ``items`` has ``item_id`` and ``text``.  Items are answered in sets of bounded size, so there may be any number of them.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    sets = 1 if size <= SET_CHARS else -(-2 * size // SET_CHARS)
    found = None
    for part in range(sets):
        terms: dict[int | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == part).select("item_id", "text").where("text is not null").collect():
            terms.setdefault(row["item_id"], set()).update(text_terms(row["text"].encode()))
        answers = _search_set(docs, terms, k)
        found = answers if found is None else found.union(answers)
    best = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
