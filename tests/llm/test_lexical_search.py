"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from rentscope.llm import lexical_search
from rentscope.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in queries.items():
        scored = []
        for doc, c in counted:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in query if c[t])
            scored.append((-score, -1 if doc is None else doc, doc))
        out += [(item, r, doc, -s) for r, (s, _, doc) in enumerate(sorted(scored, key=lambda x: x[:2])[:k], 1) if s]
    return sorted(out, key=str)


def answers(spark, docs, items, k=10):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as item_id").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as doc_id")
    return sorted(map(tuple, search_documents(docs, items, k).collect()), key=str)


def made_up():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(150)] + ["Éa", "éa", "中文", "it's", "x-1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(1, 80)))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, " ?!"), (None, docs[5][1]), (7, docs[8][1]), (2003, "W3 w140 " * 40_000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(25)]
    items += [(30, docs[5][1]), (31, None), (32, "..."), (33, "nowhere"), (3, "w149"), (None, "W1 w2 w2"), (34, "w0 " * 50_000)]
    return docs, items


def test_best_documents_equal_scoring_all(spark, monkeypatch):
    docs, items = made_up()
    expected = brute_force(docs, items)
    assert answers(spark, docs, items) == expected
    assert answers(spark, docs, items, 3) == [e for e in expected if e[1] <= 3]
    monkeypatch.setattr(lexical_search, "SET_CHARS", 100_000)
    assert answers(spark, docs, items) == expected


def test_empty_tables(spark):
    docs, items = made_up()
    assert answers(spark, [], items) == answers(spark, docs[:9], []) == answers(spark, [(1, None)], items) == []
