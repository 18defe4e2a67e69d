"""Benchmark windows in documents, against a plain search for every window at every place."""

import random
import re

import pytest

from rentscope.llm import decontamination
from rentscope.llm.decontamination import remove_contaminated, scan_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up items and documents over few words, so that windows recur, repeat and overlap."""
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choices(["Ab", "b", "é1", "c-d"], k=n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 4])] + [(5, None), (6, "--"), (7, text(12)), (8, text(10))]
    docs = [(i, draw.choice([text(25), text(8) + " zz " + items[i % 4][1].upper(), text(60)])) for i in range(60)]
    docs += [(60, None), (61, ""), (62, items[0][1] * 400), (63, "?!"), (5, docs[5][1])]
    return items, docs


def frames(spark, rows):
    items, docs = rows
    return (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as n_hit", "'y' as item_id"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_scan_finds_what_a_plain_search_finds(spark, rows):
    docs, items = frames(spark, rows)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in scan_documents(docs, items).collect())
    assert got == sorted((i, *plain_scan(t, rows[0])) for i, t in rows[1])


def test_several_hash_sets_give_the_same_hits(spark, rows, monkeypatch):
    docs, items = frames(spark, rows)
    docs = docs.distinct()
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "spans"]
    whole = sorted(scan_documents(docs, items).select(columns).collect())
    clean = sorted(r.doc_id for r in remove_contaminated(docs, items).collect())
    monkeypatch.setattr(decontamination, "SET_CHARS", 150)
    assert sorted(scan_documents(docs, items).select(columns).collect()) == whole
    assert sorted(r.doc_id for r in remove_contaminated(docs, items).collect()) == clean
    assert clean == [r.doc_id for r in whole if r.n_hit == 0]


def test_several_hash_sets_judge_each_row_by_its_own_text(spark, rows, monkeypatch):
    items, docs = rows
    docs, items = frames(spark, (items, [(None if i % 3 else i % 2, t) for i, t in docs + docs[:9]]))
    scan = lambda: sorted(map(str, scan_documents(docs, items).select("doc_id", "n_words", "n_hit", "item_ids", "spans").collect()))
    clean = lambda: sorted(map(str, remove_contaminated(docs, items).collect()))
    whole, kept = scan(), clean()
    monkeypatch.setattr(decontamination, "SET_CHARS", 150)
    assert scan() == whole
    assert clean() == kept


def test_empty_tables(spark, rows):
    docs, items = frames(spark, rows)
    assert scan_documents(docs.limit(0), items).count() == 0
    assert scan_documents(docs, items.limit(0)).where("n_hit > 0 or size(item_ids) > 0").count() == 0
    assert remove_contaminated(docs, items.limit(0)).columns == docs.columns
