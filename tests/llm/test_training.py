"""Tests for sampling labelled documents: size limit, deduplication and conflicting labels."""

from airledger.llm.training import sample_labelled_docs

LABEL_SCHEMA = "doc_id long, toxic int"


def test_keeps_one_text_per_doc_id(spark):
    docs = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id) as doc_id", "concat('text ', id) as text"
    )
    labels = spark.createDataFrame([(0, 1), (1, 0)], LABEL_SCHEMA)
    sample = sample_labelled_docs(docs, labels, max_documents=2).select(
        "doc_id", "text", "toxic"
    )
    assert sorted(sample.collect()) == [(0, "text 0", 1), (1, "text 1", 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(2_000).selectExpr("id as doc_id", "string(id) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    first, second = (
        sorted(sample_labelled_docs(docs.repartition(n), labels, 50).collect())
        for n in (1, 7)
    )
    assert len(first) == 50 and first == second


def test_deduplicates_texts_and_drops_invalid_rows(spark):
    texts = [
        (1, "same"),
        (2, "same"),
        (3, ""),
        (4, None),
        (5, "unlabelled"),
        (None, "nameless"),
    ]
    labels = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 1), (4, 1), (5, None), (None, 1), (9, 1)], LABEL_SCHEMA
    )
    sample = sample_labelled_docs(
        spark.createDataFrame(texts, "doc_id long, text string"), labels, 10
    )
    assert sample.select("doc_id", "text", "toxic").collect() == [(1, "same", 1)]
