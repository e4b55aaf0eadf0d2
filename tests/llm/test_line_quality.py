"""Tests for the line classifier: inference against brute-force enumeration, and held-out accuracy."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm import queries
from airledger.llm.corpus import read_table
from airledger.llm.line_quality import compute_marginals, train_line_model
from airledger.llm.training import is_held_out, sample_labelled_docs, minimise
from tests.llm.samples import make_edge_case_documents, documents, junk, prose

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*map(junk, range(40)), *map(prose, range(40, 160))])
    labels = [(index, int(index >= 40)) for index in range(160)] + [
        (None, 0),
        (50, None),
        (999, 0),
    ]
    return train_line_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def score_texts(spark, model, texts):
    return [row[0] for row in documents(spark, texts).select(model.score()).collect()]


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    chain_ids = np.array([0, 0, 0, 0, 1, 3, 3, 3])
    logits = np.random.default_rng(0).normal(0, 2, len(chain_ids))
    labellings = np.array(list(product([0, 1], repeat=len(chain_ids))))
    agreements = (labellings[:, 1:] == labellings[:, :-1])[
        :, chain_ids[1:] == chain_ids[:-1]
    ]
    weights = np.exp(labellings @ logits + coupling * agreements.sum(axis=1))
    p_good, p_agree, log_partition = compute_marginals(logits, chain_ids, coupling)
    assert p_good == pytest.approx(weights @ labellings / weights.sum())
    assert p_agree == pytest.approx(weights @ agreements / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_optimiser_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 100, 10_000])
    optimum = np.array([3.0, -2.0, 1.0])
    actual = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), 3
    )
    assert actual == pytest.approx(optimum, abs=1e-2)


def test_held_out_documents_are_classified_correctly(spark, corpus):
    scored_df = queries.quality_scores(spark, corpus)
    assert scored_df.dtypes[1:] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out = (
        scored_df.join(read_table(spark, corpus, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    for label in 0, 1:
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, corpus, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, corpus, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original, retrained = (
        queries.train_quality_model(spark, corpus_dir)
        for corpus_dir in (corpus, str(tmp_path))
    )
    assert retrained.weights == pytest.approx(original.weights)


def test_mixed_document_score_approximates_fraction_of_good_bytes(spark, model):
    good, bad = prose(1000, 600), junk(1001)
    assert score_texts(spark, model, [good, bad, f"{good}\n{bad}"]) == pytest.approx(
        [1, 0, len(good) / len(good + bad)], abs=0.08
    )


def test_ambiguous_line_is_smoothed_towards_its_neighbours(model):
    assert model.coupling > 0
    chain_ids = np.zeros(3, int)
    p_among_good, p_among_bad = (
        compute_marginals(np.array([logit, 0, logit]), chain_ids, model.coupling)[0][1]
        for logit in (5, -5)
    )
    assert p_among_bad < 0.4 and p_among_good > 0.6


def test_trailing_junk_lowers_score_of_long_text(spark, model):
    text = "\n".join([prose(5, 30_000), *map(junk, range(300))])
    assert score_texts(spark, model, [text])[0] < 0.5


def test_scores_all_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    rows = docs.select("text", model.score().alias("score")).collect()
    assert len(rows) == docs.count()
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert score_texts(spark, model, []) == []


def test_model_trained_without_labels_accepts_text(spark):
    untrained_model = train_line_model(
        make_edge_case_documents(spark), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_texts(spark, untrained_model, [prose(0)])[0] >= queries.MIN_QUALITY


def test_training_sample_is_bounded_and_deduplicated(spark):
    labels_df = spark.createDataFrame(
        [(index, 1) for index in range(60)], LABELS_SCHEMA
    )
    assert (
        sample_labelled_docs(
            documents(spark, map(prose, range(30))), labels_df, 7
        ).count()
        == 7
    )
    assert (
        sample_labelled_docs(documents(spark, ["same"] * 30), labels_df, 7).count() == 1
    )
