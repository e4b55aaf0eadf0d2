"""Helpers for reading a corpus and passing its texts to NumPy in size-bounded sub-batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.concurrency import repartition_across_cores
from airledger.files import Directory
from airledger.scratch import checkpoint_lookup_table
from airledger.session import configure

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Up to this size, shuffling a table is cheaper than processing it on a single core.
SMALL_TABLE_BYTES = 32 << 20

# Bytes of text a task processes at a time. Intermediate arrays use tens of bytes per input byte.
PORTION_SIZE = 4 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and limit Arrow batches to `PORTION_SIZE` bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", PORTION_SIZE)
    return configure(spark)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` table from a corpus folder."""
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table with `read_table`, repartitioning it if it is small and has too few files to use all cores."""
    df = read_table(spark, folder, name)
    files = df.inputFiles()
    if 2 * len(files) > spark.sparkContext.defaultParallelism:
        return df
    is_small = sum(Directory(spark, file).size() for file in files) <= SMALL_TABLE_BYTES
    return repartition_across_cores(df) if is_small else df


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split text or list arrays into sub-batches of about `PORTION_SIZE` bytes or items, keeping values intact."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        sub_batch_ids = np.cumsum(length_fn(batch).to_numpy()) // PORTION_SIZE
        starts = np.flatnonzero(np.diff(sub_batch_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def apply_dedup_results(
    docs: DataFrame, dedup_results: DataFrame, fingerprint: Column
) -> DataFrame:
    """Filter `docs` using `dedup_results`, which holds `doc_id`, `fingerprint` and `kept` for every row.

    Rows are matched by ID. To avoid data loss, rows with a null ID are always retained, and a non-unique
    ID retains one row per distinct kept text. `fingerprint` is only evaluated for non-unique IDs.
    """
    results_by_id = dedup_results.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_ids = checkpoint_lookup_table(
        results_by_id.filter("not kept or n_rows > 1").selectExpr(
            "doc_id as id", "kept"
        )
    )
    join_condition = docs["doc_id"] == affected_ids["id"]
    unaffected_docs = docs.join(affected_ids, join_condition, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    candidates = docs.join(duplicate_ids, join_condition, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    fingerprinted = candidates.select(
        F.struct("*").alias("doc"), "doc_id", fingerprint.alias("fingerprint")
    )
    retained_docs = fingerprinted.join(
        dedup_results.filter("kept"), ["doc_id", "fingerprint"], "left_semi"
    )
    return unaffected_docs.union(retained_docs.select("doc.*"))
