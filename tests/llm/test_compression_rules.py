"""Tests for quality rules: counts against reference SQL, and compression-ratio bands on synthetic text."""

import base64
import random
import string

import pytest
import zstandard
from pyspark.sql import functions as F

from airledger.llm import queries, sql
from airledger.llm.compression_rules import Rules, apply_rules, fit_bands
from airledger.llm.corpus import read_table
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    make_edge_case_documents,
    run_duckdb_sql,
    documents,
    junk,
    prose,
)


def make_random_text(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def make_compressible_text(n_words):
    """Generate highly compressible text with no repeated words."""
    return " ".join(
        f"https://example.org/catalogue/item?number={index}" for index in range(n_words)
    )


def collect_rule_results(spark, *texts):
    return apply_rules(documents(spark, texts)).collect()


def test_counts_match_reference_sql(spark, any_corpus):
    expected = run_duckdb_sql(
        sql.TEXT_COUNTS, documents=read_table(spark, any_corpus, "documents")
    )
    result_df = queries.rule_verdicts(spark, any_corpus)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
    assert result_df.filter("base_failed and kept").isEmpty()


def test_counts_match_hand_computed_values(spark):
    (row,) = collect_rule_results(spark, "a b c é#\n \na b c\n \na b c\n<x>")
    assert (row.n_words, row.word_chars, row.n_symbols) == (11, 14, 3)
    assert (row.n_dup_lines, row.n_repeat_words) == (1, 9)


def test_each_rule_reports_its_rejection_reason(spark):
    mixed_text = f"{make_random_text(200)} {make_compressible_text(140)}"
    rows = collect_rule_results(
        spark,
        prose(0, 50),
        prose(0, 49),
        prose(0, 40) * 3,
        make_compressible_text(300),
        make_random_text(60),
        mixed_text,
    )
    assert [row.reason for row in rows] == [
        None,
        "too_few_words",
        "repeated_words",
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]
    assert [row.kept for row in rows] == [True] + [False] * 5


def test_long_random_letter_text_is_rejected_as_incompressible(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(600)
    ]
    assert collect_rule_results(spark, " ".join(words))[0].reason == "incompressible"


@pytest.mark.parametrize(
    "alphabet, sizes",
    [(string.ascii_lowercase, (2, 9)), ("0123456789abcdef", (32, 32))],
)
def test_noise_from_a_small_alphabet_is_rejected_at_any_length(spark, alphabet, sizes):
    # These words are synthetic test data; none is a real key or digest.
    rng = random.Random(0)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(*sizes))) for _ in range(5_000)
    ]
    rows = collect_rule_results(
        spark,
        *(" ".join(words[:n_words]) for n_words in (50, 100, 200, 500, 2_000, 5_000)),
    )
    assert [row.kept for row in rows] == [False] * 6


def test_short_lowercase_unpunctuated_prose_is_not_flagged_as_random(spark):
    texts = [
        prose(seed, 50).lower().replace(",", "").replace(".", "") for seed in range(100)
    ]
    assert "random_characters" not in {
        row.reason for row in collect_rule_results(spark, *texts)
    }


def test_prose_of_any_length_is_kept_and_ratio_covers_full_text(spark):
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    for row in collect_rule_results(
        spark, *(prose(size, size) for size in (60, 200, 1_000, 10_000, 100_000))
    ):
        assert row.kept
        assert row.ratio == len(compressor.compress(row.text.encode())) / len(
            row.text.encode()
        )


def test_good_documents_that_pass_base_rules_are_kept(spark, corpus):
    labelled_df = queries.rule_verdicts(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    assert (
        labelled_df.filter("quality = 1 and not base_failed")
        .selectExpr("avg(int(kept))")
        .first()[0]
        >= 0.99
    )


def collect_fitted_reasons(spark, texts):
    docs = documents(spark, texts)
    return [row.reason for row in apply_rules(docs, fit_bands(docs)).collect()]


def test_fitted_bands_reject_outliers_but_keep_text_in_a_rare_script(spark):
    to_cyrillic = str.maketrans(string.ascii_lowercase, "абвгдежзиклмнопрстуфхцчшщэ")
    outliers = [junk(1), prose(0).translate(to_cyrillic)]
    assert [row.reason for row in collect_rule_results(spark, *outliers)] == [
        None,
        None,
    ]
    typical_texts = [prose(seed, 60 + seed // 2) for seed in range(600)]
    assert (
        collect_fitted_reasons(spark, outliers + typical_texts)
        == ["repetitive"] + [None] * 601
    )


def test_many_near_duplicates_do_not_skew_fitted_bands(spark):
    typical_texts = [prose(seed, 60 + seed // 2) for seed in range(600)]
    near_duplicates = [f"{junk(1)} {index}" for index in range(3_000)]
    assert (
        collect_fitted_reasons(spark, typical_texts + near_duplicates)
        == [None] * 600 + ["repetitive"] * 3_000
    )


def test_bands_fitted_to_few_texts_stay_wide(spark):
    assert (
        fit_bands(documents(spark, []))
        == fit_bands(documents(spark, [None, ""]))
        == Rules()
    )
    unseen_docs = documents(
        spark, [prose(size, size) for size in (60, 120, 1_000, 50_000)]
    )
    assert (
        apply_rules(unseen_docs, fit_bands(make_edge_case_documents(spark)))
        .filter("not kept")
        .isEmpty()
    )


def test_limits_are_interpolated_by_log_length(spark):
    rules = Rules(bands=((100, 0.4, 1.0), (10_000, 0.2, 0.6)))
    lengths_df = spark.createDataFrame([(0,), (1_000,), (10**9,)], "n long")
    actual = [
        limit
        for row in lengths_df.select(*rules.limits(F.col("n"))).collect()
        for limit in row
    ]
    assert actual == pytest.approx([0.4, 1.0, 0.3, 0.8, 0.2, 0.6])


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    result_df = apply_rules(docs)
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert len(rows) == docs.count()
    assert {
        (row.n_words, row.ratio, row.kept, row.doc) for row in rows if not row.text
    } == {(0, None, False, "mine")}
    assert collect_rule_results(spark) == []
