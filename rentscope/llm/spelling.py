"""Grouping the spelling variants of a corpus' words by a variable-length gram index.

Two words are near if one inserted, deleted or replaced character turns one into the other.  A word's form is its
most frequent near word, if that is at least twice as frequent as the word itself; following forms leads to its root.

The index rests on a dictionary of grams: a gram that many words contain is too common to tell words apart, so it is
pruned in favour of the grams that extend it by one character.  Reading on from any place in a word, exactly one
dictionary gram begins there.  Each word is cut into such grams twice, from its start and from its end.  One edit
affects at most one gram of each reading, whatever the word; all grams before and behind it stay as they are, in both
words alike.  So near words are found in the lists of all the grams that some edit leaves alone, and merging those lists
is a join on them.  Candidates are then compared in the short part between.

Words are runs of ASCII letters (A-Z lower-cased) and of the letters and signs from U+00C0 to U+00FF.  A null or empty
text has none; rows that repeat count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from re import compile as pattern
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table, stored

#: Shortest word, in code points, and fewest occurrences.
MIN_LENGTH, MIN_COUNT = 5, 3

#: A gram in more than this share of all words is replaced by longer ones, up to the length below.
COMMON, LONGEST_GRAM = 1 / 20, 3

#: One word in this many loses a letter before it is counted, as if mistyped.
TYPO_ODDS = 97

#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 300_000

# Letters stay (A-Z in lower case), other ASCII characters become spaces.  U+00C0 to U+00FF are the bytes C3 80 to C3 BF.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_NO_OTHER = bytes(b for b in range(256) if b < 194 or b == 195)
_OTHER = pattern(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")


def text_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a text in UTF-8."""
    text = text.translate(_LETTERS)
    return (_OTHER.sub(b" ", text) if text.translate(None, _NO_OTHER) else text).split()


def mistyped(doc_id: int | None, words: list[bytes]) -> dict[bytes, bytes]:
    """The words of a document that lose a letter, and what is left of them."""
    seed = crc32(b"%s:" % str("" if doc_id is None else doc_id).encode())
    out = {}
    for word in [w for w in set(words) if not crc32(w, seed) % TYPO_ODDS]:
        letters = word.decode()
        at = crc32(word, seed) % len(letters)
        out[word] = (letters[:at] + letters[at + 1:]).encode()
    return out


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[bytes] = Counter()

    def counts() -> pa.RecordBatch:
        long_enough = {w: n for w, n in held.items() if len(w) >= MIN_LENGTH}
        return pa.RecordBatch.from_arrays([pa.array(long_enough, pa.binary()).cast(pa.string()),
                                           pa.array(long_enough.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
            if not text.is_valid:
                continue
            words = text_words(text.as_py())
            held.update(words)
            for word, left in mistyped(doc_id, words).items():
                n = words.count(word)
                held[word] -= n
                held[left] += n
            if len(held) > HELD_WORDS:
                yield counts()
                held.clear()
    yield counts()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words that are long and frequent enough."""
    return docs.select("doc_id", "text").mapInArrow(_count_batches, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")) \
        .where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT))


def common_grams(words: DataFrame) -> set[str]:
    """The grams that more than ``COMMON`` of the words contain.

    A word has few distinct grams, so these are at most that number divided by ``COMMON``.
    """
    starts = F.sequence(F.lit(1), F.length("word"))
    grams = F.array_distinct(F.flatten(F.transform(starts, lambda at: F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_GRAM - 1)), lambda size: F.substring("word", at, size)))))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {r["gram"] for r in counted.where(F.col("count") > COMMON * words.count()).collect()}


def cuts(word: str, common: set[str]) -> list[int]:
    """Where the dictionary grams of ``word`` end, read from its start; 0 counts too.

    The word's own end counts only if its last gram is complete, as that gram might go on in a longer word.
    """
    ends, start = [0], 0
    while start < len(word):
        size = 1
        while size < LONGEST_GRAM and word[start:start + size] in common:
            size += 1
            if start + size > len(word):
                return ends
        start += size
        ends.append(start)
    return ends


def edit_keys(word: str, common: set[str]) -> list[tuple[int, str]]:
    """``(key, between)`` for the grams that each possible edit of ``word`` leaves alone, and the part between them.

    Equal grams before and behind the edit have equal keys; as keys are hashes, different ones sometimes do too.
    """
    size = len(word)
    before = cuts(word, common)
    behind = cuts(word[::-1], common)
    left, right = {0: 0}, {size: 0}
    for a, b in zip(before, before[1:]):
        left[b] = crc32(word[a:b].encode(), left[a])
    for a, b in zip(behind, behind[1:]):
        right[size - b] = crc32(word[size - b:size - a].encode(), right[size - a])
    # The last cut at or before each place, and the first one at or behind it.
    last, first = list(range(size + 1)), list(range(size + 1))
    for i in range(1, size + 1):
        last[i] = i if i in left else last[i - 1]
    for i in range(size - 1, -1, -1):
        first[i] = i if i in right else first[i + 1]
    # A character put in before place i leaves what begins at i alone, one taken out or replaced what begins at i + 1.
    spans = {(last[i], first[i]) for i in range(size + 1)} | {(last[i], first[i + 1]) for i in range(size)}
    return [((left[a] << 32 | right[b]) - 2**63, word[a:b]) for a, b in spans]


def in_tasks(table: DataFrame) -> DataFrame:
    """``table``, to be joined in tasks: tables of words look small on disk, but fill the driver if it has to send them out."""
    return table.hint("merge")


def near_words(words: DataFrame) -> DataFrame:
    """``a`` and ``b``, both ways round, for every two rows of ``words`` (``id``, ``word``) with near words."""
    common = common_grams(words)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *k) for i, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist()) for k in edit_keys(word, common)]
            ids, keys, between = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(between, pa.string())],
                                             ["id", "key", "between"])

    keys = words.select("id", "word").mapInArrow(keyed, "id long, key long, between string")
    one, other = keys.toDF("a", "key", "part"), keys.toDF("b", "key", "other_part")
    # Equal ends don't change the number of edits, so the parts between them tell it.
    likely = one.join(in_tasks(other), "key").where("a < b and abs(length(part) - length(other_part)) <= 1") \
        .where(F.levenshtein("part", "other_part") == 1).select("a", "b").distinct()
    # Different ends share a key now and then, so the whole words decide.
    pairs = likely.join(in_tasks(words.select(F.col("id").alias("a"), F.col("word").alias("word_a"))), "a") \
        .join(in_tasks(words.select(F.col("id").alias("b"), F.col("word").alias("word_b"))), "b") \
        .where(F.levenshtein("word_a", "word_b", 1) == 1).select("a", "b")
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: the last row that is reached from each ``id`` by way of ``form``.

    Each round doubles the steps taken.  A form is at least twice as frequent as its word, so six rounds cover any count.
    """
    roots = stored(forms.select("id", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        ahead = stored(roots.join(in_tasks(further), "root", "left"), "spelling")
        roots = ahead.select("id", F.coalesce("further", "root").alias("root"))
        if ahead.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` with its occurrences, ``form`` and ``root``; see :func:`spelling_report`."""
    # Ids follow the order in which near words are preferred, so the best of several is the one with the smallest id.
    words = stored(count_words(docs).orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "spelling")
    near = near_words(words).groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n_near"), F.min("b").alias("best"))
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    listed = stored(words.join(in_tasks(near), "id", "left").join(in_tasks(best), "best", "left"), "spelling")
    has_form = F.col("form_n") >= 2 * F.col("n")
    roots = follow_forms(listed.where(has_form).select("id", F.col("best").alias("form")))
    named = roots.join(in_tasks(words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))), "root").select("id", "root_word")
    return listed.join(in_tasks(named), "id", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n"))


def spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with their spelling variants: ``form``, the more common near word (or null); ``root``,
    the last of a chain of forms; ``n``, ``n_near`` and ``form_n``, the occurrences, near words and occurrences of the form."""
    return spelling_variants(read_table(spark, folder, "documents"))
