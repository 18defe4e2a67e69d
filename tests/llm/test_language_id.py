import random

from rentscope.llm.language_id import document_languages, identify_languages


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (2, "123 !?", "en"), (2, "½ ² Ⅷ 12", "en"), (None, "the house by the river", "x")],
                                 "doc_id long, text string, lang string")
    english, german = "the old house stands by the river and people walk there ", "das alte haus steht am fluss und die leute gehen dort "
    labelled = spark.createDataFrame([(english * 3, "en"), (german * 3, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    found = sorted((r.doc_id or 0, r.lang) for r in identify_languages(docs, labelled).collect())
    assert found == [(0, "en"), (1, "und"), (2, "und"), (2, "und"), (2, "und")]
    assert {r.lang for r in identify_languages(docs, labelled.limit(0)).collect()} == {"und"}


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").where("length(text) > 100").select("doc_id", "lang")
    judged = document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged) > 0


def test_a_shared_heading_and_long_texts_do_not_mislead(spark):
    draw = random.Random(8)
    words = {"a": ["".join(draw.choices("abcdefgh", k=5)) for _ in range(60)], "b": ["".join(draw.choices("abcdefgh", k=5)) for _ in range(60)]}
    # A made-up heading, longer than a passage, begins every text.
    heading = "subscribe to our newsletter " * 60
    text = lambda lang, n=600: heading + " ".join(draw.choices(words[lang], k=n))
    labelled = spark.createDataFrame([(text(x), x) for x in words for _ in range(40)], "text string, lang string")
    docs = spark.createDataFrame([(x, text(x, n)) for x in words for n in (300, 100_000)], "doc_id string, text string")
    assert all(r.lang == r.doc_id for r in identify_languages(docs, labelled).collect())
    assert identify_languages(docs.limit(0), labelled).count() == 0


def test_languages_in_several_sets(spark, monkeypatch):
    # Made-up languages of 40 words each.
    draw = random.Random(4)
    languages = {f"l{i}": ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(40)] for i in range(5)}
    text = lambda lang: " ".join(draw.choices(languages[lang], k=300))
    labelled = spark.createDataFrame([(text(x), x) for x in languages for _ in range(30)], "text string, lang string")
    docs = spark.createDataFrame([(x, text(x)) for x in languages] + [("und", "1"), ("und", "1")], "doc_id string, text string")
    whole = sorted(identify_languages(docs, labelled).collect())
    assert len(whole) == 7 and all(r.lang == r.doc_id for r in whole)
    monkeypatch.setattr("rentscope.llm.language_id.LANGUAGES", 2)
    assert sorted(identify_languages(docs, labelled).collect()) == whole
