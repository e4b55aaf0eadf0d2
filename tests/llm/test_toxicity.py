"""Tests for the toxicity classifier chain: held-out accuracy and how later models use earlier predictions.

All abusive texts in these tests are synthetic.
"""

import os
from itertools import product

import numpy as np
import pytest

from airledger.llm import queries
from airledger.llm.corpus import read_table
from airledger.llm.toxicity import Features, fit_chain, train_chain
from tests.llm.samples import SYLLABLES, make_edge_case_documents, documents, prose

LABEL_SCHEMA = "doc_id long, rude int, menacing int, toxic int"
CATEGORIES = ["rude", "menacing", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    texts = []
    labels = [(None, 1, 1, 1), (0, None, None, None)]
    for index in range(300):
        rude, menacing = index % 7 == 0, index % 11 == 0
        texts.append(
            prose(index) + rude * f" zork{SYLLABLES[index % 24]}" + menacing * " Grüx"
        )
        labels.append((index, int(rude), int(menacing), int(rude or menacing)))
    return train_chain(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA), CATEGORIES
    )


def predict_labels(docs, chain):
    return [
        [probability > 0.5 for probability in row[0]]
        for row in docs.select(chain.probabilities()).collect()
    ]


def test_held_out_documents_are_classified_correctly(spark):
    # The smaller corpora have too few labelled toxic texts in languages other than English.
    corpus = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, corpus, "labels").withColumnRenamed("toxic", "label")
    held_out = (
        queries.toxicity_scores(spark, corpus)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.toxic for row in held_out if row.label]) >= 0.9
    assert np.mean([row.toxic for row in held_out if not row.label]) <= 0.01


def test_detects_unseen_inflections_anywhere_in_text(spark, chain):
    texts = [
        prose(900),
        "«ZORKISH»!",
        prose(901, 50_000) + " grüx.",
        prose(902, 50_000),
        "zorks and grüx",
    ]
    assert predict_labels(documents(spark, texts), chain) == [
        [False, False, False],
        [True, False, True],
        [False, True, True],
        [False, False, False],
        [True, True, True],
    ]


def test_detects_toxic_suffix_in_compound_word(spark, chain):
    texts = [
        f"{prose(900)} Donaudampfschiff{suffix}" for suffix in ("zork", "grüx", "fahrt")
    ]
    assert predict_labels(documents(spark, texts), chain) == [
        [True, False, True],
        [False, True, True],
        [False] * 3,
    ]


def test_learns_toxic_terms_in_unsegmented_text(spark):
    def make_clause(seed, is_toxic):
        # Synthetic text: random characters, with an invented insult somewhere after the third if toxic.
        characters = list(
            np.random.default_rng(seed).choice(
                list("山水日月天地人木火土金风雨云花草"), 30
            )
        )
        characters.insert(3 + seed % 28, "咕噜" * is_toxic)
        return "".join(characters) + "。"

    docs = documents(spark, [make_clause(seed, seed % 5 == 0) for seed in range(300)])
    chain = train_chain(docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic"))
    held_out_df = documents(
        spark, [make_clause(seed, seed % 2) for seed in range(900, 928)]
    )
    assert predict_labels(held_out_df, chain) == [[False], [True]] * 14


def test_learns_rare_toxic_term_repeated_in_few_documents(spark):
    suffixes = [" zork"] * 30 + [" vlemk" * 4] * 3 + [" quibbet zork"] * 3 + [""] * 264
    docs = documents(
        spark, [prose(index) + suffix for index, suffix in enumerate(suffixes)]
    )
    chain = train_chain(docs, docs.selectExpr("doc_id", "int(doc_id < 36) as toxic"))
    texts = [prose(900) + " vlemk" * 3, prose(901) + " quibbet" * 3, prose(902)]
    assert predict_labels(documents(spark, texts), chain) == [[True], [False], [False]]


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    words = ["".join(letters) for letters in product("bcdfgkmpvxz", repeat=3)][:1_100]
    suffixes = [f" {word}" * 3 for word in words] * 4 + [""] * 15_000
    docs = documents(
        spark, [prose(index, 5) + suffix for index, suffix in enumerate(suffixes)]
    )
    chain = train_chain(docs, docs.selectExpr("doc_id", "int(doc_id < 4400) as toxic"))
    texts = [prose("unseen", 5) + f" {word}" * 3 for word in [*words, ""]]
    *toxic_predictions, clean_prediction = predict_labels(
        documents(spark, texts), chain
    )
    assert (toxic_predictions.count([True]), clean_prediction) == (1_100, [False])


def test_later_models_use_earlier_categories_as_features(chain):
    assert [len(model) - 2 * len(chain.stems) for model in chain.models.values()] == [
        1,
        2,
        3,
    ]
    assert (chain.models["toxic"][-2:] > 0.5).all()


def test_overfitted_category_gets_low_weight_in_next_model():
    random_labels = np.random.default_rng(0).integers(0, 2, 400)
    one_hot_features = Features(np.arange(400), np.arange(400), np.ones(400), 400, 400)
    first, second = fit_chain(
        one_hot_features,
        np.column_stack([random_labels, random_labels]),
        n_folds=5,
        penalty=0.1,
    )
    assert np.array_equal(first[:-1] + first[-1] > 0, random_labels)
    assert second[-1] < 0.5


def test_handles_edge_case_rows_and_empty_tables(spark, chain):
    docs = make_edge_case_documents(spark)
    assert predict_labels(docs, chain) == [[False] * 3] * docs.count()
    assert predict_labels(documents(spark, []), chain) == []
    untrained = train_chain(docs, spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES)
    assert predict_labels(docs, untrained) == [[False] * 3] * docs.count()
