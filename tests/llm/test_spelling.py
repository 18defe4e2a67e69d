"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter
from zlib import crc32

from rentscope.llm.spelling import spelling_report, spelling_variants, text_words

WORD = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def brute_force(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in WORD.findall(text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()), key=str)


def report(spark, path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as word", "1 as n", "2 as id") \
        .repartition(3).write.parquet(f"{path}/documents.parquet")
    return sorted(map(tuple, spelling_report(spark, str(path)).collect()), key=str)


def test_variants_equal_a_comparison_of_all_words(spark, tmp_path):
    draw = random.Random(3)
    syllables = ["th", "an", "e", "ing", "tion", "é", "ß", "ou", "er"]
    words = ["".join(draw.choices(syllables, k=draw.randint(2, 5))) for _ in range(300)]
    words += [w[:i] + draw.choice("aeinqz") + w[i + draw.randint(0, 1):] for w in words for i in [draw.randrange(len(w))]]
    rows = [(i, " ".join(draw.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=400))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, "12 - !"), (None, "AÉIOU aÉiou中aÉiou ××××× " * 3), rows[5], rows[5],
             (102, ("a" * 30_000 + " ") * 3 + ("a" * 30_001 + ".") * 7), (103, "three three threes threes threes " * 9000)]
    expected = brute_force(rows)
    assert sum(bool(r[1]) for r in expected) > 50 and any(r[1] != r[2] for r in expected if r[1])
    assert report(spark, tmp_path, rows) == expected


def test_words_with_colliding_keys_are_not_near(spark, tmp_path):
    one, other = "otoqznop", "rpzzxvru"
    assert crc32(one.encode()) == crc32(other.encode())
    draw = random.Random(5)
    rows = [(i, f"{w} " * 3) for i, w in enumerate([f"{one}é", f"{other}ü", *["".join(draw.choices("abcdefghijklm", k=9)) for _ in range(200)]])]
    assert report(spark, tmp_path, rows) == brute_force(rows)


def test_no_table_of_words_is_sent_through_the_driver(spark):
    docs = spark.createDataFrame([(1, "three three threes three threes threes threes three three three")], "doc_id long, text string")
    variants = spelling_variants(docs)
    assert variants.count() == 2
    assert "Broadcast" not in variants._jdf.queryExecution().executedPlan().toString()


def test_words_of_odd_texts():
    text = "Naïve’s Œuvre, CAFÉ_déjà-vu¿ 中文abc\U0001f600d"
    assert [w.decode() for w in text_words(text.encode())] == [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)]


def test_empty_table(spark, tmp_path):
    assert report(spark, tmp_path, []) == []
