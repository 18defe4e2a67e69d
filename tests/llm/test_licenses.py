"""License phrases and notices against a plain word-by-word search."""

import re

from rentscope.llm.licenses import NOTICES, PHRASES, license_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BSD = next(text for label, text in NOTICES if label == "bsd")

TEXTS = [
    None, "", "...", "MIT License", "the MIT\nlicense, apache-license; mit license mit license",
    "GNU General Public License and Mozilla Public License", "general public mit license general  public license",
    "é mit licenses MIT é license", BSD.upper(), BSD.replace("source and", "source code and").replace("are permitted", "is"),
    BSD[:40], "Licensed under CC BY-NC 4.0.", "x " * 30000 + "Apache License", "MIT License " * 3000,
]


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase in PHRASES for i in range(len(words))
             if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_a_plain_search_and_notices_add_labels(spark, tmp_path):
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (None, TEXTS[3]), (3, TEXTS[6])]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as id", "3 as label") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = license_report(spark, str(tmp_path)).collect()
    assert sorted(map(str, ((r.doc_id, *r[1:6]) for r in got))) == sorted(map(str, ((i, *plain(t)) for i, t in rows)))
    labels = {r.doc_id: (r.labels, r.score) for r in got}
    assert labels[8] == ("bsd", 1.0)
    assert labels[9][0] == "bsd" and 0.6 < labels[9][1] < 1
    assert labels[10] == ("", 0.0)
    assert labels[11] == ("cc-by-nc", 1.0)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert license_report(spark, str(tmp_path)).count() == 0
