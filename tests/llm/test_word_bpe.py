"""The word encoder against the tokenizer library, text for text."""

import random
from hashlib import sha256

import numpy as np
import pytest

from rentscope.llm import word_bpe
from rentscope.llm.word_bpe import Encoder, WordVocabulary, encode_documents, token_digests, vocabulary_path

ODD_TEXTS = [None, "", " \n", "it's we'll THE End", "a" * 5000, "ab" * 3000 + " 12 ½", "<|endoftext|>x<|startoftext|>",
             "Ångström é ΣΑΣ İ 中文 \U0001f600", "a</w> </w>", "tab\tline\x0b\x1c\x85end"]


@pytest.fixture(scope="module")
def vocabulary():
    return WordVocabulary(vocabulary_path())


def library_ids(vocabulary, texts):
    return [e.ids for e in vocabulary.whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_library_on_random_and_odd_texts(vocabulary):
    draw = random.Random(5)
    letters = "aaabbcdeéñstharen' 01<|>/w.ßΣ中\n"
    texts = ODD_TEXTS + ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(3000)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(vocabulary).encode(texts)]
    assert got == library_ids(vocabulary, texts)


def test_every_latin_character_is_cut_as_the_library_cuts_it(vocabulary):
    texts = [f"a{chr(c)}b 1{chr(c)}{chr(c)}'{chr(c)}s" for c in range(0x400)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(vocabulary).encode(texts)]
    assert got == library_ids(vocabulary, texts)


def test_forgetting_words_changes_nothing(vocabulary, monkeypatch):
    texts = ["one two three four", "two three five", "one six"]
    want = Encoder(vocabulary).encode(texts)
    monkeypatch.setattr(word_bpe, "REMEMBERED_WORDS", 2)
    monkeypatch.setattr(word_bpe, "GROUP_CHARS", 5)
    assert Encoder(vocabulary).encode(texts) == want


def test_documents_are_encoded_and_decoded(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD_TEXTS, ODD_TEXTS[3]])],
                                 "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in encode_documents(docs, vocabulary_path()).collect()}
    ids = library_ids(vocabulary, [*ODD_TEXTS, ODD_TEXTS[3]])
    for i, want in enumerate(ids):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert rows[i].decoded == vocabulary.whole.decode(want, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), vocabulary_path()).count() == 0


def test_digests_equal_those_of_the_library(spark, vocabulary, tmp_path):
    texts = [*ODD_TEXTS, ODD_TEXTS[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 as n_tokens", "1 as digests")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = {(i, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
             sha256(vocabulary.whole.decode(ids, skip_special_tokens=False).encode()).hexdigest())
            for i, ids in enumerate(library_ids(vocabulary, texts))}
    assert set(map(tuple, token_digests(spark, str(tmp_path)).collect())) == want
