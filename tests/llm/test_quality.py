import random

from rentscope.llm.quality import fit_quality, keep_good, quality_report, score_column


def made_up_texts(n, seed):
    """Plain sentences (good) beside shouted, repeated and symbol-ridden ones, made up for the test."""
    rng = random.Random(seed)
    words = "the river house stands near old trees and people walk there every evening after work with their dogs".split()
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(10, 60))]
        if i % 2:
            text = rng.choice([[w.upper() + "!!" for w in text], [text[0]] * len(text), [w + "###" for w in text]])
        rows.append((i, " ".join(text), 1 - i % 2))
    return rows


def test_unseen_texts_are_told_apart(spark):
    columns = "doc_id long, text string, quality int"
    rows = made_up_texts(400, 1)
    train = spark.createDataFrame(rows, columns)
    odd_labels = spark.createDataFrame([(0, None), (None, 1), (9999, 1), (2, 1)], "doc_id long, quality int")
    labels = train.select("doc_id", "quality").union(odd_labels)
    model = fit_quality(train.select("doc_id", "text"), labels)
    test = made_up_texts(200, 2)
    docs = spark.createDataFrame(test, columns)
    scored = docs.select("quality", score_column(spark, docs["text"], model).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 190
    kept = keep_good(docs, labels.join(train, "doc_id", "left_semi"))
    assert kept.columns == docs.columns


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "  "), (4, "wörd " * 200_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(docs, none)
    assert [r[0] for r in docs.select(score_column(spark, docs["text"], model)).collect()] == [0.5] * 4
    model = fit_quality(spark.createDataFrame(made_up_texts(60, 3), "doc_id long, text string, quality int"),
                        spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int"))
    scores = [r[0] for r in docs.select(score_column(spark, docs["text"], model)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_held_out_accuracy(spark, small_tables):
    found = quality_report(spark, small_tables)
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    judged = found.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert found.count() == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    assert sum(r.quality == r.predicted for r in judged) >= 0.8 * len(judged)
