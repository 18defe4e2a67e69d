import corpus_pipeline
from rentscope.llm.tables import stored


def test_stages_keep_columns_and_clean_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, small_tables), "test")
        assert kept.dtypes == docs.dtypes, name
        assert 0 < kept.count() <= docs.count()
        docs = kept
    coded = corpus_pipeline.encode_texts(spark, docs, small_tables)
    assert coded.count() == docs.count()
    assert coded.where("n_tokens is null or n_tokens <> octet_length(ids) / 4").count() == 0


def test_masking_counts_characters_anew(spark):
    # The password is made up.
    rows = [(1, "password = abc123xyz end", 24), (2, "plain", 5), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = corpus_pipeline.mask_secrets(spark, docs.selectExpr("*", "doc_id as masked"), "").collect()
    assert all(r.masked == r.doc_id for r in found)
    masked = {r.doc_id: (r.text, r.n_chars) for r in found}
    assert masked == {1: ("[SECRET] end", 12), 2: ("plain", 5), 3: (None, None)}
