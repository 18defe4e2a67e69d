import random
import re

from rentscope.llm.components import connected_components
from rentscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force(rows):
    """Groups by comparing every two sets of word runs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {}
    for (doc_id, _), x in zip(rows, label):
        first[x] = min(first.get(x, doc_id), doc_id)
    return [(doc_id, len(s), first[x]) for (doc_id, _), s, x in zip(rows, sets, label)]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two three four five", "Ünï çödé ÀB", "ünï çödé Àb", "x " * 3000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([8, 40, 200]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts)) + [(3, "one"), (500, texts[20])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, component_id string")
    found = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    expected = brute_force(rows)
    assert sorted(map(tuple, found)) == sorted(expected)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({a for a, _, c in expected if a == c})


def test_one_row_stays_for_each_group_whatever_its_id(spark):
    texts = [" ".join(f"t{i}w{j}" for j in range(30)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[2] + " more"), (7, texts[3]), (7, texts[4]),
            (8, texts[4]), (8, texts[5]), (None, None), (None, None), (7, " "), (7, " ")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [rows[i] for i in (0, 2, 4, 5, 6, 8, 9, 10, 11, 12)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (100, 90)}
