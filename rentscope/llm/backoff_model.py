"""Scoring texts with a word-pair language model that backs off to single words.

A text is its words (runs of characters other than ASCII white space, A-Z in lower case) and one end mark, which also
stands before the first word.  Counts of words and pairs are discounted by Good-Turing.  What the discounts leave over
after a word goes to the words not seen after it, in proportion to their own probability; the weight that makes the
probabilities after each word add up to exactly one is kept with the word.

All words and all pairs count.  The model is two tables, words and pairs, partitioned by key.  Their most frequent
entries, a fixed number, go to every task; a text's other words and pairs are joined to the tables.  Tables and joins
hold 64-bit keys of words, never the words.

A null or empty text is one end mark.  Without training texts every word is unknown.  Rows may repeat ids and texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import in_fold, read_table, scratch_folder, stored, written
from rentscope.llm.word_hashes import WordHasher

#: Most words and pairs that every task holds.
SHARED_WORDS, SHARED_PAIRS = 1 << 19, 1 << 20

#: Counts up to this one are discounted.
DISCOUNTED = 5

#: Counts gathered in a task before they are passed on.
GATHERED = 2_000_000

END = np.uint64(0xE0D)

#: Keys of words in the joined table start here, above those of pairs.
_WORD_KEYS = 1 << 62

#: Bits by which a pair's first word is turned before the second one is laid over it.
_TURN = 31


def token_groups(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(tokens, starts)`` for each group of texts: all tokens, and where each text begins."""
    for words, counts in WordHasher().hash_groups(texts):
        tokens = np.insert(words, np.cumsum(counts), END)
        yield tokens, np.cumsum(counts + 1) - counts - 1


def _tally(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pd.DataFrame]:
    """Counts of the values of each part's first array, with what the others (``names``) hold beside them; passed on
    whenever enough have gathered."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= GATHERED:
            yield _counted(held, names)
            held, size = [], 0
    if held:
        yield _counted(held, names)


def _counted(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    keys, *others = map(np.concatenate, zip(*parts))
    _, at, n = np.unique(keys, return_index=True, return_counts=True)
    return pd.DataFrame({name: x[at] for name, x in zip(names, others)} | {"n": n})


def _band(n: str = "n") -> Column:
    """Counts in steps of about a twentieth."""
    return F.floor(F.log(F.col(n).cast("double")) * 20)


def _shared_from(counts: DataFrame, most: int) -> int:
    """The lowest band from which on at most ``most`` entries lie."""
    bands = sorted(counts.groupBy(_band().alias("band")).count().collect(), reverse=True)
    total, lowest = 0, 1 << 30
    for band, n in bands:
        total += n
        if total > most:
            break
        lowest = band
    return lowest


def discounts(counts: DataFrame) -> np.ndarray:
    """Good-Turing's share of each count from 0 to ``DISCOUNTED`` that is kept; 1 where the counts of counts don't bear one out."""
    found = {r["n"]: r["count"] for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}
    kept = np.ones(DISCOUNTED + 1)
    n = [found.get(r, 0) for r in range(DISCOUNTED + 2)]
    if all(n[1:]):
        beyond = (DISCOUNTED + 1) * n[-1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            share = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if beyond < 1 else 1.0
            kept[r] = share if 0 < share <= 1 else 1.0
    return kept


def _discounted(kept: np.ndarray, n: Column) -> Column:
    return n * F.when(n <= DISCOUNTED, F.get(F.array(*map(F.lit, kept.tolist())), n.cast("int"))).otherwise(1.0)


@dataclass
class SharedModel:
    """The part of the model that every task holds.  Scores are logarithms to base 10."""

    total: int
    distinct: int
    unknown: float
    words: np.ndarray
    base: np.ndarray
    score: np.ndarray
    weight: np.ndarray
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    gain: np.ndarray = field(default_factory=lambda: np.empty(0))

    @property
    def unknown_base(self) -> float:
        return -np.log10(self.total + self.distinct + 1)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's place among the shared words; the last place, one past them, if it is none."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, len(self.words))

    def pairs_of(self, tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of the word before each token and of the token: the place of a shared word, 62 bits of any other's hash."""
        end = np.array([END])
        codes = np.append(self.find(end), at)
        second = np.where(codes < len(self.words), codes, np.append(end, tokens).view(np.int64) & (_WORD_KEYS - 1))
        return second[:-1], second[1:]

    def score_texts(self, texts: pd.Series) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
        """For each group of texts their sums over what is shared, and ``text``, ``key``, ``n`` of what must be looked up."""
        done = 0
        for tokens, starts in token_groups(texts):
            at = self.find(tokens)
            sizes = np.diff(starts, append=len(tokens))
            text = np.repeat(np.arange(done, done + len(starts)), sizes)
            pairs = pair_key(*self.pairs_of(tokens, at))
            # Each token also stands before another, the end mark before the first.
            score = self.score[at] + self.weight[at]
            open_pairs = np.ones(len(tokens), bool)
            if len(self.pairs):
                place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
                hit = self.pairs[place] == pairs
                score += np.where(hit, self.gain[place], 0.0)
                open_pairs &= ~hit
            rare = at == len(self.words)
            yield (pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat((~rare).astype(np.int64), starts),
                                 "base": np.add.reduceat(self.base[at], starts), "score": np.add.reduceat(score, starts)}),
                   pd.DataFrame({"text": np.concatenate((text[open_pairs], text[rare])),
                                 "key": np.concatenate((pairs[open_pairs], word_key(tokens[rare].view(np.int64))))})
                   .value_counts(sort=False).rename("n").reset_index())
            done += len(starts)


def pair_key(first, second):
    """A pair's key in the joined table, from the codes of its words."""
    if isinstance(first, Column):
        turned = F.shiftleft(first, _TURN).bitwiseAND(F.lit(_WORD_KEYS - 1)).bitwiseOR(F.shiftright(first, _TURN))
        return turned.bitwiseXOR(second)
    return ((first << _TURN) & (_WORD_KEYS - 1) | (first >> _TURN)) ^ second


def word_key(word):
    """A word's key in the joined table: 62 bits of its hash."""
    return (word & (_WORD_KEYS - 1)) + _WORD_KEYS if isinstance(word, np.ndarray) else word.bitwiseAND(F.lit(_WORD_KEYS - 1)) + F.lit(_WORD_KEYS)


@dataclass
class BackoffModel:
    """``shared`` by all tasks, and the ``table`` of all else: ``key``, ``known``, ``base_gain`` and ``gain``, which are
    added for each occurrence to what an unknown word or pair scores."""

    shared: SharedModel
    table: DataFrame


def _after_word(of: Column, kept: Column, seen: Column) -> tuple[Column, Column]:
    """What a word's followers are counted against, and the log10 weight of all other words after it."""
    # A word whose followers lose nothing by the discounts counts once more, so that something is left for others.
    against = F.when(of - kept > 1e-6, of.cast("double")).otherwise(kept + 1)
    return against, F.log10((1 - kept / against) / (1 - seen))


def fit_backoff(docs: DataFrame) -> BackoffModel:
    """Counts the words and pairs of all ``docs`` and derives the model, whose table is written to the work folder."""
    with scratch_folder(docs.sparkSession, "language-model") as folder:
        return _fit(docs, folder)


def _fit(docs: DataFrame, folder: str) -> BackoffModel:
    spark = docs.sparkSession

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = (tokens.view(np.int64) for batch in batches for tokens, _ in token_groups(batch["text"]))
        return _tally(((t, t) for t in tokens), ["key"])

    words = written(docs.select("text").mapInPandas(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), f"{folder}/words")
    kept = discounts(words)
    n_all, distinct, once, weighed = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
                                               F.coalesce(F.sum(_discounted(kept, F.col("n"))), F.lit(0.0))).first()
    # Unknown words together get the share of words seen once, and never nothing.
    unknown = max(once, 1) / (n_all + 1) if once < n_all else 0.5
    word_score = lambda n: F.log10(_discounted(kept, n) * F.lit((1 - unknown) / max(weighed, 1e-9)))
    base = F.log10((F.col("n") + 1) / F.lit(float(n_all + distinct + 1)))
    known = words.where(_band() >= _shared_from(words, SHARED_WORDS)).select("key", base.alias("base"), word_score(F.col("n")).alias("score")) \
        .toArrow().to_pandas()
    known = known.iloc[np.argsort(known["key"].to_numpy().view(np.uint64))]
    shared = SharedModel(n_all, distinct, float(np.log10(unknown)), known["key"].to_numpy().view(np.uint64),
                         np.append(known["base"].to_numpy(), -np.log10(n_all + distinct + 1)),
                         np.append(known["score"].to_numpy(), np.log10(unknown)), np.zeros(len(known) + 1))
    sent = spark.sparkContext.broadcast(shared)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sent.value
        pairs = (model.pairs_of(tokens, model.find(tokens)) for batch in batches for tokens, _ in token_groups(batch["text"]))
        return _tally(((pair_key(*p), *p) for p in pairs), ["first", "second"])

    first, second, n = F.col("first"), F.col("second"), F.col("n")
    is_shared = lambda word: word < len(known)
    # Every token is the second word of one pair and the first of another, so a rare word's count is the sum over its
    # pairs.  These meet in one task; pairs with a shared second word, which may be many, are spread over all.
    meet = F.when(is_shared(second), pair_key(first, second)).otherwise(second)
    counted = docs.select("text").mapInPandas(count_pairs, "first long, second long, n long").withColumn("meet", meet) \
        .repartition("meet").groupBy("meet", "first", "second").agg(F.sum("n").alias("n")) \
        .withColumn("of_second", F.sum("n").over(Window.partitionBy("meet")))
    near = pa.table({"second": pa.array(np.arange(len(known))), "shared_score": pa.array(shared.score[:-1])})
    pairs = written(counted.join(F.broadcast(spark.createDataFrame(near, "second long, shared_score double")), "second", "left")
                    .select("first", "second", "n", F.coalesce("shared_score", word_score(F.col("of_second"))).alias("score")), f"{folder}/pairs")
    pair_band = _shared_from(pairs, SHARED_PAIRS)
    pairs = pairs.withColumn("kept", _discounted(discounts(pairs), n))
    likelihood = F.pow(F.lit(10.0), "score")
    gain = (F.log10(F.col("kept") / F.col("against")) - F.col("weight") - F.col("score")).alias("gain")

    against, weight = _after_word(F.sum("n"), F.sum("kept"), F.sum(likelihood))
    after_shared = written(pairs.where(is_shared(first)).groupBy("first").agg(against.alias("against"), weight.alias("weight")), f"{folder}/weights")
    weights = after_shared.select("first", "weight").toArrow().to_pandas()
    shared.weight[weights["first"]] = weights["weight"]
    of_shared = pairs.where(is_shared(first)).join(F.broadcast(after_shared), "first")
    to_all = is_shared(second) & (_band() >= pair_band)
    top = of_shared.where(to_all).select(pair_key(first, second).alias("key"), gain).toArrow().to_pandas().sort_values("key")
    shared.pairs, shared.gain = top["key"].to_numpy(), top["gain"].to_numpy()

    entry = lambda key, known, base_gain, gain: F.struct(key.alias("key"), F.lit(known).alias("known"), base_gain.alias("base_gain"), gain.alias("gain"))
    pair_entry = entry(pair_key(first, second), 0, F.lit(0.0), gain)
    in_order = Window.partitionBy("first").orderBy("second")
    over = lambda x: F.sum(x).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    against, weight = _after_word(F.col("of"), F.col("all_kept"), F.col("seen"))
    # A rare word brings its own score and its weight for the word after it, once, beside the pairs that it begins.
    word_entry = F.when(F.col("place") == 1, entry(word_key(first), 1, F.log10(F.col("of") + 1.0),
                                                   word_score(F.col("of")) - F.lit(shared.unknown) + F.col("weight")))
    of_rare = pairs.where(~is_shared(first)) \
        .select("*", over("n").alias("of"), over("kept").alias("all_kept"), over(likelihood).alias("seen"), F.row_number().over(in_order).alias("place")) \
        .select("*", against.alias("against"), weight.alias("weight")) \
        .select(F.inline(F.array_compact(F.array(pair_entry, word_entry))))
    rest = of_shared.where(~to_all).select(F.inline(F.array(pair_entry)))
    return BackoffModel(shared, stored(rest.union(of_rare), "language-model"))


def score_documents(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row of ``docs``: its tokens, those
    seen in training, and its log10 probability by counts plus one and by the model."""
    sent = docs.sparkSession.sparkContext.broadcast(model.shared)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for sums, open_ in sent.value.score_texts(batch["text"]):
                rows = batch.iloc[done:done + len(sums)]
                done += len(sums)
                # Sums have keys of their own, below those of the table.
                yield pd.concat([sums.assign(row=rows["row"].to_numpy(), doc_id=rows["doc_id"].to_numpy(), key=-1 - rows["row"].to_numpy(), n=1),
                                 pd.DataFrame({"row": batch["row"].to_numpy()[open_["text"]], "key": open_["key"], "n": open_["n"]})])

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    parts = numbered.mapInPandas(score, f"row long, key long, n int, doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_known long, base double, score double")
    added = lambda own, gain: F.sum(F.coalesce(own, F.lit(0)) + F.coalesce(F.col("times") * F.col(gain), F.lit(0)))
    return parts.withColumnRenamed("n", "times").join(model.table, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), added("n_known", "known").cast("long").alias("n_known"),
        added("base", "base_gain").alias("base_score"), added("score", "gain").alias("score")).drop("row")


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document, learned from six sevenths of them; the rest are held out."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 7, 2)
    model = fit_backoff(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.shared.total).cast("long").alias("train_tokens"),
        "base_score", "score")
