"""Corpus pipeline from raw documents to token ids: filter by quality, deduplicate, mix sources and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the full output
of the previous stage. All stages but the last return rows of `docs` unmodified, whatever their schema.
Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from airledger.llm import exact_dedup, mixing, queries, simhash
from airledger.llm.corpus import configure_session, read_texts
from airledger.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and empty documents using a classifier trained on the labelled documents in `sf_dir`."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score() >= queries.MIN_QUALITY
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one row with the largest id per text. Rows with a null id are kept."""
    configure_session(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per group. Rows with a null id are kept."""
    configure_session(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, has its target share of words."""
    configure_session(spark)
    weights = mixing.assign_cyclic_weights(docs, queries.WEIGHT_CYCLE)
    return mixing.mix_corpus(docs, weights, queries.MIX_SHARE, queries.MAX_COPIES)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, plus checksums of the ids and of the decoded text."""
    configure_session(spark)
    return queries.with_tokens_and_checksums(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result as Parquet."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
