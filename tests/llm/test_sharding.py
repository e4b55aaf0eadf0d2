"""Tests for histogram-sort sharding: balanced shards, contiguous slots and a single shuffle."""

import zlib
from collections import Counter, defaultdict

import pytest

from airledger.llm import queries, sharding
from airledger.llm.corpus import read_table
from airledger.llm.sharding import shard_by_bytes
from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    documents,
    with_clashing_columns,
)


def assert_balanced(rows, n_shards, tolerance=0.002):
    shards = [[row for row in rows if row.shard == shard] for shard in range(n_shards)]
    assert sum(map(len, shards)) == len(rows)
    mean_size = sum(row.size for row in rows) / n_shards
    max_deviation = max(tolerance * mean_size, *(row.size for row in rows))
    for shard in shards:
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
        assert abs(sum(row.size for row in shard) - mean_size) <= max_deviation


def test_written_shards_contain_each_document_exactly_once(spark, any_corpus):
    docs = collect_by_id(read_table(spark, any_corpus, "documents"))
    result = queries.byte_shards(spark, any_corpus)
    assert [dtype for _, dtype in result.dtypes[1:]] == [
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        text = (docs[row.doc_id].text or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert (row.law, row.grown_shard) == ("bytes", None)
    assert_balanced(rows, 8)


def test_splitters_are_refined_to_meet_tight_tolerance(spark):
    docs = spark.range(40_000).selectExpr(
        "id as doc_id", "repeat(string(id), 1 + id % 3) as text"
    )
    assert_balanced(
        shard_by_bytes(docs, 3, tolerance=1e-5).collect(), 3, tolerance=1e-5
    )


def test_only_oversized_duplicate_groups_are_split(spark):
    texts = (
        ["the same page"] * 3_000
        + [f"page {index % 2_000}" for index in range(6_000)]
        + ["long" * 30]
    )
    rows = shard_by_bytes(documents(spark, texts), 8).collect()
    assert_balanced(rows, 8)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        "the same page"
    ]


@pytest.mark.parametrize("shared_id", ["7", "null"])
def test_heavily_duplicated_row_is_spread_across_shards(spark, shared_id):
    docs = spark.range(9_000).selectExpr(
        f"if(id % 3 = 0, {shared_id}, id) as doc_id",
        "if(id % 3 = 0, 'same', string(id)) as text",
    )
    rows = shard_by_bytes(with_clashing_columns(docs), 8).collect()
    assert_balanced(rows, 8)
    assert Counter(row[:2] for row in rows) == Counter(docs.collect())


def test_sharding_shuffles_once_and_is_independent_of_partitioning_and_piece_size(
    spark, monkeypatch
):
    docs = documents(spark, [f"text {index}" for index in range(500)])
    sharded_df = shard_by_bytes(docs, 2)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    monkeypatch.setattr(sharding, "MAX_PIECE_BYTES", 200)
    small_pieces_df = shard_by_bytes(docs.repartition(7), 2)
    assert collect_by_id(sharded_df) == collect_by_id(small_pieces_df)
    assert (
        small_pieces_df.selectExpr("slot", "spark_partition_id() as task")
        .toPandas()
        .task.nunique()
        > 20
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = shard_by_bytes(docs, 3)
    rows = sharded_df.collect()
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert len(rows) == docs.count()
    assert {(row.key, row.piece, row["a.b"]) for row in rows} == {("mine",) * 3}
    assert_balanced(rows, 3)
    assert shard_by_bytes(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        shard_by_bytes(docs, 0)
