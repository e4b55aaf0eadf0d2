"""Corpus directory fixtures: the sf0.01 test corpus and a generated edge-case corpus."""

import os

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, PAGES_SCHEMA, documents, junk, prose


@pytest.fixture(scope="session")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *map(prose, range(8)),
        *map(junk, range(4)),
    ]
    documents(spark, texts, ["b", None, "a"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    pages = [
        (index, index % 3 and "https://example.org/" or None, text)
        for index, text in enumerate(texts)
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{corpus_dir}/pages.parquet"
    )
    return corpus_dir


@pytest.fixture(params=["corpus", "odd_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
