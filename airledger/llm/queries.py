"""Queries that run each operator with its production settings on a full table in a corpus folder.

The folder contains `documents.parquet`, `labels.parquet` and `pages.parquet`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (
    compression_rules,
    exact_dedup,
    mixing,
    sharding,
    simhash,
    toxicity,
    warc,
)
from airledger.llm.bpe import Tokenizer
from airledger.llm.corpus import read_table, read_texts, text_bytes
from airledger.llm.html_text import extract_main_text
from airledger.llm.line_quality import LineModel, train_line_model
from airledger.llm.training import is_held_out
from airledger.scratch import new_scratch_path, materialize

MIN_QUALITY = 0.7
MAX_TOXICITY = 0.5
N_SHARDS = 8
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WEIGHT_CYCLE = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out of training."""
    score = train_quality_model(spark, folder).score().alias("score")
    scored = read_texts(spark, folder).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write shards balanced by byte size, and return each document's shard, slot and checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sharding.write_shards(
        docs, new_scratch_path(spark, "shards"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, compression ratios, and whether it passes rules fitted to the corpus."""
    docs = read_texts(spark, folder).select("doc_id", "text")
    return compression_rules.apply_rules(docs, compression_rules.fit_bands(docs)).drop(
        "text"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    encoded = with_tokens_and_checksums(read_texts(spark, folder))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sized_docs = materialize(
        mixing.with_sizes(read_texts(spark, folder)).select("doc_id", "size", "source")
    )
    plan = mixing.plan_mix(
        sized_docs,
        mixing.assign_cyclic_weights(sized_docs, WEIGHT_CYCLE),
        MIX_SHARE,
        MAX_COPIES,
    )
    return mixing.with_copies(sized_docs, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's record and full payload."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_warc(read_texts(spark, folder, "pages"), archive_path)
    return warc.build_payload_index(warc.read_warc(spark, archive_path))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = read_texts(spark, folder, "pages").select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag, overall probability and per-category probabilities."""
    classifier_chain = toxicity.train_chain(
        read_table(spark, folder, "documents"),
        _read_training_labels(spark, folder),
        seeds=toxicity.CATEGORY_SEEDS,
    )
    scored = read_texts(spark, folder).select(
        "doc_id", classifier_chain.probabilities().alias("chances")
    )
    return scored.select(
        "doc_id",
        (F.col("chances.toxic") > MAX_TOXICITY).alias("toxic"),
        F.col("chances.toxic").alias("score"),
        *(
            F.col("chances")[category].alias(f"{category}_score")
            for category in toxicity.CATEGORY_SEEDS
        ),
        is_held_out().alias("held_out"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_texts(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retained document id, duplicate group size and text digest for each document."""
    docs = read_texts(spark, folder).select(
        "doc_id", "text", F.sha2(text_bytes(), 256).alias("text_sha256")
    )
    return exact_dedup.find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def train_quality_model(spark: SparkSession, folder: str) -> LineModel:
    """Train the quality classifier on the folder's labels, excluding the held-out set."""
    return train_line_model(
        read_table(spark, folder, "documents"), _read_training_labels(spark, folder)
    )


def with_tokens_and_checksums(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and the SHA-256 of the ids and of their decoded bytes.

    The vocabulary is loaded from `tokenizer_folder`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    ids = F.col("token_ids.token_ids")
    decoded = F.col("token_ids.decoded")
    return docs.withColumn(
        "token_ids", Tokenizer.from_file(path).round_trip()
    ).withColumns(
        {
            "n_tokens": F.size(ids).cast("long"),
            "ids_sha256": F.sha2(F.array_join(ids.cast("array<string>"), ","), 256),
            "decoded_sha256": F.sha2(decoded, 256),
            "token_ids": ids,
        }
    )


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())
