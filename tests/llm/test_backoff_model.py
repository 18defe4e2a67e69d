import math
import re
from collections import Counter

import pytest

from rentscope.llm.backoff_model import fit_backoff, language_model_report, pair_key, score_documents

TRAIN = ["a b c a b", "A b d", "b c", None, "", "a a a a", "é b c d e f g", "the end", "the end of a b", "b b c"]


def base_score(texts, text):
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    counts = Counter(w for t in texts for w in words(t))
    total = sum(counts.values())
    return (len(words(text)), sum(counts[w] > 0 for w in words(text)),
            sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(text)))


@pytest.fixture(params=[None, 3])
def shared(request, monkeypatch):
    """The model with all entries shared, and with nearly all of them looked up."""
    if request.param:
        monkeypatch.setattr("rentscope.llm.backoff_model.SHARED_WORDS", request.param)
        monkeypatch.setattr("rentscope.llm.backoff_model.SHARED_PAIRS", request.param)


def test_base_scores_and_normalisation(spark, shared):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(TRAIN)], "doc_id long, text string, score double")
    model = fit_backoff(docs)
    texts = [*TRAIN, "a b unseen", "x y"]
    rows = list(enumerate(texts))
    score = lambda r: {x.doc_id: x for x in score_documents(spark.createDataFrame(r, "doc_id long, text string"), model).collect()}
    found = score(rows)
    for i, text in rows:
        n, known, base = base_score(TRAIN, text)
        assert (found[i].n_tokens, found[i].n_known) == (n, known)
        assert math.isclose(found[i].base_score, base, abs_tol=1e-9)
        assert found[i].score < 0
    assert found[0].score > found[0].base_score


def test_probabilities_after_a_word_add_up_to_one(spark):
    model = fit_backoff(spark.createDataFrame([(i, t) for i, t in enumerate(TRAIN)], "doc_id long, text string")).shared
    gains = dict(zip(model.pairs.tolist(), model.gain))
    for first in range(len(model.words)):
        after = 10 ** (model.weight[first] + model.unknown)
        for last in range(len(model.words)):
            after += 10 ** (model.weight[first] + model.score[last] + gains.get(pair_key(first, last), 0))
        assert math.isclose(after, 1, abs_tol=1e-9)


@pytest.mark.parametrize("words, pairs", [(3, 3), (0, 0), (3, 1000)])
def test_pairs_of_rare_words_count_as_those_of_shared_words(spark, monkeypatch, words, pairs):
    docs = spark.createDataFrame(list(enumerate([*TRAIN, "x a", "d c unseen e f"])), "doc_id long, text string")
    scores = lambda: [r.score for r in score_documents(docs, fit_backoff(docs.where("doc_id < 10"))).orderBy("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr("rentscope.llm.backoff_model.SHARED_WORDS", words)
    monkeypatch.setattr("rentscope.llm.backoff_model.SHARED_PAIRS", pairs)
    assert scores() == pytest.approx(whole, abs=1e-9)


def plain_discounts(counts):
    """Good-Turing's discounted value of each count up to five, where the counts of counts bear one out."""
    n = Counter(counts)
    beyond = 6 * n[6] / n[1] if n[1] else 1
    shares = {r: ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) for r in range(1, 6)} \
        if all(n[r] for r in range(1, 7)) and beyond < 1 else {}
    return lambda r: r * shares[r] if 0 < shares.get(r, 0) <= 1 else r


def plain_backoff(texts):
    """A function giving a text's log10 probability by word pairs backing off to words, from plain dictionaries."""
    split = lambda t: (t or "").lower().split()
    words = Counter(w for t in texts for w in [*split(t), None])
    pairs = Counter(p for t in texts for p in zip([None, *split(t)], [*split(t), None]))
    word_value, pair_value = plain_discounts(words.values()), plain_discounts(pairs.values())
    unknown = sum(n == 1 for n in words.values()) / (words.total() + 1)
    weighed = sum(map(word_value, words.values()))
    alone = lambda w: word_value(words[w]) * (1 - unknown) / weighed if w in words else unknown

    def after(first, second):
        seen = {b: n for (a, b), n in pairs.items() if a == first}
        if not seen:
            return alone(second)
        kept, of = sum(map(pair_value, seen.values())), sum(seen.values())
        of = of if of - kept > 1e-6 else kept + 1
        if second in seen:
            return pair_value(seen[second]) / of
        return (1 - kept / of) / (1 - sum(map(alone, seen))) * alone(second)

    return lambda t: sum(math.log10(after(*p)) for p in zip([None, *split(t)], [*split(t), None]))


def test_scores_equal_a_plain_backoff_model(spark, shared):
    repeated = [f"a{n}x{i} b{n}x{i}" for n in range(1, 7) for i in range(30 // n**2 + 1) for _ in range(n)]
    texts = [*repeated, *TRAIN]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [*TRAIN, "a1x3 b1x3", "b2x1 a1x3 unseen b5x0", "x " * 3000 + "a b"]
    found = score_documents(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), fit_backoff(docs)).collect()
    plain = plain_backoff(texts)
    assert {r.doc_id: r.score for r in found} == pytest.approx({i: plain(t) for i, t in enumerate(asked)}, rel=1e-9)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_backoff(none)
    assert score_documents(none, model).count() == 0
    row = score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)


def test_held_out_texts_are_likelier_than_by_counts(spark, small_tables):
    rows = language_model_report(spark, small_tables).collect()
    assert len(rows) == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
