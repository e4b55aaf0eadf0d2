"""Tests for exact deduplication, checked against a group-by on the full text."""

from pyspark.sql import functions as F

from airledger.llm import exact_dedup, queries, sql
from airledger.llm.corpus import read_table
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    run_duckdb_sql,
    documents,
    prose,
)


def collect_chunks(spark, *texts):
    return [
        row[0]
        for row in documents(spark, texts)
        .select(exact_dedup.split_into_chunks(F.col("text")))
        .collect()
    ]


def assert_groups_by_text(docs, result_df):
    expected = run_duckdb_sql(sql.EXACT_DUPLICATE_GROUPS, documents=docs).drop_columns(
        "text_sha256"
    )
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)


def test_duplicate_groups_match_reference_sql(spark, any_corpus):
    expected = run_duckdb_sql(
        sql.EXACT_DUPLICATE_GROUPS, documents=read_table(spark, any_corpus, "documents")
    )
    assert_same_rows(
        queries.exact_duplicate_groups(spark, any_corpus).toArrow(), expected
    )


def test_chunks_are_bounded_lossless_and_stable_under_insertion(spark):
    texts = prose(0, 20_000), "New start. " + prose(0, 20_000), "😀" * 40_000
    original, shifted, uniform = chunk_lists = collect_chunks(spark, *texts)
    assert tuple(map("".join, chunk_lists)) == texts
    assert len(original) > 50 and len(set(shifted) - set(original)) <= 2
    assert max(map(len, uniform)) <= exact_dedup.MAX_CHUNK_CHARS


def test_chunk_order_and_count_distinguish_texts(spark):
    first, second, *_ = collect_chunks(spark, prose(0, 2_000))[0]
    texts = [first + second, second + first, first, first * 2, first + second]
    docs = documents(spark, [*texts, "\0", "\1\2", "\1", "\1\1", "a\0", "a"])
    assert_groups_by_text(docs, exact_dedup.find_exact_duplicates(docs))


def test_chunk_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large):
    long_text = prose(1, 3_000)
    docs = documents(
        spark,
        [
            "ab",
            "cd",
            "ab",
            "Ab",
            long_text,
            long_text[:-1] + "!",
            long_text,
            *EDGE_CASE_TEXTS,
        ]
        + ["hot"] * 500,
    )
    assert_groups_by_text(
        docs, exact_dedup.find_exact_duplicates(docs, digest=F.length)
    )


def test_texts_with_different_invalid_utf8_bytes_are_not_duplicates(spark):
    raw_df = spark.createDataFrame(
        [(0, b"a\xff"), (1, b"a\xfe"), (2, b"a\xff")], "doc_id long, text binary"
    )
    result_df = exact_dedup.find_exact_duplicates(
        raw_df.withColumn("text", F.col("text").cast("string"))
    )
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {0: 2, 1: 1, 2: 2}


def test_deduplicates_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    kept_ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert kept_ids == [None, None, *range(1, 11), 100, 101, 101]
    duplicates_df = exact_dedup.find_exact_duplicates(docs).filter("doc_id = 100")
    assert (
        duplicates_df.select("keep_id", "group_size", "kept", "recipe").collect()
        == [(100, 2, True, "mine")] * 2
    )
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []


def test_keeps_unique_text_that_shares_an_id_with_a_dropped_duplicate(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (2, "a"), (1, "unique")], "doc_id long, text string"
    )
    assert sorted(exact_dedup.drop_exact_duplicates(docs).collect()) == [
        (1, "unique"),
        (2, "a"),
    ]
