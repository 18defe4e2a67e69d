"""Encoding texts with a word-level byte-pair vocabulary, and decoding the ids again.

Each distinct word is first cut greedily into the longest known tokens.  That proposal is the exact encoding
if, and only if, no merge rule would have fired across any boundary between two neighbouring tokens; all
neighbouring pairs of a batch are tested together on arrays.  Only words with a failing pair are merged rule
by rule.  Ids travel as packed little-endian unsigned 32-bit integers, four bytes a token.

The vocabulary file is of the kind whose words end in a marked last character and whose text is composed
(NFC), lower-cased and stripped of white space before it is cut into words.  A null or empty text has no ids.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"

#: Distinct words, and their characters, whose ids a task remembers before it starts afresh; this bounds memory, not results.
REMEMBERED_WORDS, REMEMBERED_CHARS = 300_000, 6_000_000

#: Characters of text whose new words are looked up together.
GROUP_CHARS = 1_000_000

#: Texts whose characters all lie below this one are cut here; others by the tokenizer's own rules for all scripts.
_FIRST_OTHER_SCRIPT = 0x180
_SPACES = "\t-\r \x85\xa0"


def _characters(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(_FIRST_OTHER_SCRIPT) if unicodedata.category(chr(c))[0] == kind)


_LETTERS, _DIGITS = _characters("L"), _characters("N")
_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_SPACES}{_LETTERS}{_DIGITS}]+")
_OTHER_SCRIPT = re.compile(f"[^\\x00-{chr(_FIRST_OTHER_SCRIPT - 1)}]")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself where it is printable,
    else the next unused one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def pack(ids) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


class WordVocabulary:
    """The tokens and merge rules of a vocabulary file, as arrays indexed by token id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.end = spec["model"]["end_of_word_suffix"]
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        size = max(self.tokens) + 1
        self.size = size
        self.rank = np.full(size, -1, np.int64)
        self.left = np.full(size, -1, np.int64)
        self.right = np.full(size, -1, np.int64)
        rules = spec["model"]["merges"]
        a, b, made = (np.array([self.ids[x] for x in part]) for part in
                      ([r[0] for r in rules], [r[1] for r in rules], [r[0] + r[1] for r in rules]))
        first, at = np.unique(made, return_index=True)
        self.rank[first], self.left[first], self.right[first] = at, a[at], b[at]
        self.made = made
        self.pair_ranks = np.argsort(a * size + b)
        self.pairs = (a * size + b)[self.pair_ranks]
        self.splitter = re.compile("(" + ("|".join(map(re.escape, self.special)) or "(?!)") + ")")
        self.whole = Tokenizer.from_file(path)
        self.byte_characters = _byte_characters()
        self.bytes_of = {c: b for b, c in enumerate(self.byte_characters)}
        # Only tokens that their own rules build can be proposed.
        self.inner: dict[str, int] = {}
        self.last: dict[str, int] = {}
        bodies = [token.removesuffix(self.end) or token for token in self.ids]
        built = self.merge([self.symbols(body, body != token) for body, token in zip(bodies, self.ids)])
        for (token, i), body, packed in zip(self.ids.items(), bodies, built):
            if packed == pack([i]):
                (self.inner if body == token else self.last)[body] = i
        #: The length of the longest inner token by its first two characters.
        self.reach: dict[str, int] = {}
        for body in self.inner:
            self.reach[body[:2]] = max(self.reach.get(body[:2], 1), len(body))

    def symbols(self, word: str, whole: bool = True) -> list[int]:
        """The ids of single characters; the last carries the end mark if a whole word is given."""
        marks = [""] * (len(word) - 1) + [self.end * whole]
        return [self.ids[c + mark] for c, mark in zip(word, marks)]

    def merge(self, words: list[list[int]]) -> list[bytes]:
        """Exact merging of each word's symbols, packed: the earliest rule that fits is applied wherever it
        fits, from the left, until none fits.  All words take their next step together."""
        out = [b""] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        flat = np.fromiter(chain.from_iterable(words), np.int64, int(sizes.sum()))
        names = np.arange(len(words))
        while len(names):
            stops = np.cumsum(sizes)
            owner = np.repeat(np.arange(len(names)), sizes)
            rank = np.full(len(flat), sys.maxsize)
            rank[:-1] = self.rule_rank(flat[:-1], flat[1:])
            rank[stops - 1] = sys.maxsize
            best = np.minimum.reduceat(rank, stops - sizes)
            over = best == sys.maxsize
            packed = pack(flat)
            for name, start, stop in zip(names[over], (stops - sizes)[over], stops[over]):
                out[name] = packed[4 * start:4 * stop]
            at = np.flatnonzero((rank == best[owner]) & (rank < sys.maxsize))
            fresh = np.diff(at, prepend=-2) != 1
            at = at[(at - at[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
            flat[at] = self.made[rank[at]]
            keep = ~over[owner]
            keep[at + 1] = False
            sizes = (sizes - np.bincount(owner[at], minlength=len(sizes)))[~over]
            flat, names = flat[keep], names[~over]
        return out

    def propose(self, word: str) -> list[int]:
        """Longest known token first, from the left; the word's last token is one with the end mark."""
        out, at, size = [], 0, len(word)
        while (token := self.last.get(word[at:])) is None:
            stop = min(size - 1, at + self.reach.get(word[at:at + 2], 1))
            while (token := self.inner.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return [*out, token]

    def rule_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the rule that joins each pair; past every rank where there is none."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], sys.maxsize)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their characters are merged side by side.

        Takes both tokens apart, latest merge first, and asks at each step whether a rule across the boundary
        would have come before the merge just undone.  Of equal rules the left one comes first.
        """
        a, b = a.copy(), b.copy()
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        before = np.full(len(a), sys.maxsize)
        while len(open_):
            x, y = a[open_], b[open_]
            clash = self.rule_rank(x, y) < before[open_]
            good[open_[clash]] = False
            left_last = self.rank[x] > self.rank[y]
            rank = np.where(left_last, self.rank[x], self.rank[y])
            going = ~clash & (rank >= 0)
            open_, x, y, rank, left_last = open_[going], x[going], y[going], rank[going], left_last[going]
            a[open_] = np.where(left_last, self.right[x], x)
            b[open_] = np.where(left_last, y, self.left[y])
            before[open_] = rank + ~left_last
        return good

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word, given as plain text."""
        spelled = ["".join(map(self.byte_characters.__getitem__, w.encode())) for w in words]
        proposed = [self.propose(w) for w in spelled]
        sizes = np.array([len(p) for p in proposed])
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        failing = np.unique(owner[inner[~self.compatible(pairs // self.size, pairs % self.size)[place]]])
        packed, stops = pack(flat), 4 * np.cumsum(sizes)
        out = [packed[a:b] for a, b in zip((stops - 4 * sizes).tolist(), stops.tolist())]
        for i, ids in zip(failing, self.merge([self.symbols(spelled[i]) for i in failing])):
            out[i] = ids
        return out

    def cut(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if _OTHER_SCRIPT.search(text) is None:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text)
            return _WORD.findall(text.lower())
        pieces = self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))
        return [bytes(self.bytes_of[c] for c in piece).decode() for piece, _ in pieces]


class Encoder:
    """Encodes texts, remembering the packed ids of the words it has met."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        return list(self.encode_each(texts))

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of one text after another, holding those of one group at a time."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        v = self.vocabulary
        cut = [[v.cut(part) if k % 2 == 0 else [v.special[part]] for k, part in enumerate(v.splitter.split(text))]
               for text in texts]
        words = {w for parts in cut for part in parts[::2] for w in part}
        if len(self.known) + len(words) > REMEMBERED_WORDS or self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        new = [w for w in words if w not in self.known]
        if new:
            self.known_chars += sum(map(len, new))
            self.known.update(zip(new, v.encode_words(new)))
        return [b"".join(pack(part) if k % 2 else b"".join(map(self.known.__getitem__, part))
                         for k, part in enumerate(parts)) for parts in cut]


def encode_column(text: Column, path: str) -> Column:
    """The packed ids of ``text`` (null: none)."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(WordVocabulary(path))
        for texts in batches:
            yield pd.Series(encoder.encode(texts.tolist()), dtype=object)

    return encode(text)


class Decoder:
    """Turns packed ids back into text: their tokens, special ones included, with a space between."""

    def __init__(self, vocabulary: WordVocabulary):
        self.tokens = np.array([vocabulary.tokens.get(i, "") for i in range(vocabulary.size)], dtype=object)

    def decode(self, packed: bytes | None) -> str:
        return " ".join(self.tokens[np.frombuffer(packed or b"", "<u4")])


def decode_column(ids: Column, path: str) -> Column:
    """The text of packed ids."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(WordVocabulary(path))
        for packed in batches:
            yield pd.Series([decoder.decode(p) for p in packed], dtype=object)

    return decode(ids)


def digest_column(text: Column, path: str) -> Column:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of ``text``, encoded and decoded again in one step.

    Ids and decoded texts never leave the step, so a task holds one vocabulary and one group of texts.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = WordVocabulary(path)
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for texts in batches:
            yield pd.DataFrame([(len(ids) // 4, sha256(ids).hexdigest(), sha256(decoder.decode(ids).encode()).hexdigest())
                                for ids in encoder.encode_each(texts)], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed) and ``decoded`` for every row of ``docs``; other columns are not read."""
    return docs.select("doc_id", encode_column(F.col("text"), path).alias("ids")) \
        .select("doc_id", "ids", decode_column(F.col("ids"), path).alias("decoded"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents, with digests of their ids and of the text decoded from them."""
    digests = digest_column(F.col("text"), vocabulary_path())
    return read_table(spark, folder, "documents").select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")
