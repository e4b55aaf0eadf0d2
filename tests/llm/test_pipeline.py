"""End-to-end tests for the corpus pipeline: each stage is applied to the previous stage's output."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airledger.llm import compression_rules, html_text, sharding, simhash, warc
from airledger.llm.__main__ import main
from airledger.llm.corpus import read_table
from airledger.scratch import materialize
from airledger.sources.export import write_export
from tests.llm.samples import PAGES_SCHEMA, make_edge_case_documents, documents, prose
from tests.llm.test_simhash import brute_force_hamming_pairs, reference_simhash


def collect_stage_outputs(spark, docs, corpus_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert all(df.columns == docs.columns for df in outputs)
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs, corpus_dir))
        )
    return [df.collect() for df in outputs]


def n_words(rows):
    return sum(len(row.text.encode().split()) for row in rows)


def test_stages_filter_deduplicate_mix_and_encode(spark, corpus, tmp_path):
    source_df = read_table(spark, corpus, "documents")
    corpus_dir = str(tmp_path)
    near_duplicates_df = source_df.filter("n_chars > 9000").withColumns(
        {"doc_id": F.col("doc_id") + 10_000, "text": F.expr("text || ' Fin.'")}
    )
    docs = write_export(source_df.union(near_duplicates_df), corpus_dir, "documents")
    labels = write_export(
        read_table(spark, corpus, "labels"), corpus_dir, "labels"
    ).collect()
    filtered, exact_deduped, near_deduped, mixed, encoded = collect_stage_outputs(
        spark, docs, corpus_dir
    )

    accepted_ids = {row.doc_id for row in filtered}
    assert sum(
        (row.doc_id in accepted_ids) == row.quality for row in labels
    ) >= 0.98 * len(labels)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    assert len(near_deduped) < len(exact_deduped) < len(filtered) and set(
        near_deduped
    ) <= set(exact_deduped) <= set(filtered)
    assert not brute_force_hamming_pairs(
        [reference_simhash(row.text) for row in near_deduped], 3
    )
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert n_words(mixed) == pytest.approx(1.5 * n_words(near_deduped), rel=0.02)

    expected = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    for rows in encoded, corpus_pipeline.run(spark, corpus_dir).collect():
        assert Counter((row.doc_id, row.decoded_sha256) for row in rows) == expected


def test_edge_case_rows_pass_through_all_stages(spark, corpus):
    *_, mixed, encoded = collect_stage_outputs(
        spark, make_edge_case_documents(spark), corpus
    )
    assert len(encoded) == len(mixed) > 0
    assert {row["a.b"] for row in encoded} == {"mine"}


def test_empty_input_produces_empty_output(spark, corpus):
    assert collect_stage_outputs(spark, documents(spark, []), corpus) == [[]] * 5


def test_query_runs_from_command_line(spark, odd_corpus, tmp_path):
    main(["page_texts", odd_corpus, f"{tmp_path}/texts"])
    assert (
        spark.read.parquet(f"{tmp_path}/texts").count()
        == read_table(spark, odd_corpus, "pages").count()
    )


def test_crawl_is_extracted_filtered_deduplicated_and_sharded(spark, tmp_path):
    articles = [
        " ".join(text.split()) for text in (prose(1), prose(2), prose(1), "Too short.")
    ]
    pages = [
        (n, f"https://example.org/{n}", f"<nav>{n}</nav><p>{text}")
        for n, text in enumerate(articles)
    ]
    warc.write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), f"{tmp_path}/crawl")
    responses = warc.read_warc(spark, f"{tmp_path}/crawl").filter(
        "record_type = 'response'"
    )
    pages = responses.selectExpr(
        "xxhash64(record_id) as doc_id", "string(payload) as html"
    )
    docs = pages.select("doc_id", html_text.extract_main_text().alias("text"))
    filtered_df = materialize(
        compression_rules.apply_rules(docs).filter("kept").select("doc_id", "text")
    )
    shards = sharding.write_shards(
        simhash.drop_near_duplicates(filtered_df), f"{tmp_path}/shards", n_shards=2
    )
    assert sorted(row.text for row in shards.collect()) == sorted(articles[:2])
