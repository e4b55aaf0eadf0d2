"""Partition documents into shards balanced by byte size, using histogram sort.

The sort key is the hexadecimal text hash followed by the id hash. This randomises the corpus order and
keeps identical texts adjacent. Each pass computes exact byte and row counts between candidate
boundaries, and refines only the bins that contain an unresolved boundary. The passes scan a narrow
table of keys; the texts are shuffled once, after all splitters are known.

A shard may be too large for one task to sort, so the same passes also split it into partitions (the
`piece` column). Row offsets at the splitters then give slot numbers without any task reading a whole shard.

Rows with the same id and text share a key. If a boundary must fall among them, only those rows are
materialized with a salted key (a hashed unique id is appended), and the search is repeated.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.corpus import text_or_empty
from airledger.scratch import materialize_with_metrics, materialize

HASH_DIGITS = 16

# Each refinement pass splits a bin 256 ways.
PROBE_DIGITS = 2

# Use at least `spark.sql.shuffle.partitions` partitions, and more if they would exceed this size.
MAX_PIECE_BYTES = 1 << 30

# Sorts after every hexadecimal key.
MAX_KEY_SENTINEL = "Z"


class _HistogramBin(NamedTuple):
    """Key range and totals for the documents between two adjacent candidate boundaries."""

    first_key: str
    last_key: str
    n_bytes: int
    n_rows: int


def shard_by_bytes(
    docs: DataFrame, n_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 1), `shard` (zero-based) and `slot` (consecutive from 0 in each shard).

    A shard's size differs from the mean by at most `tolerance` times the mean or the largest document
    size, whichever is greater; with very few documents, shards may be empty. Identical texts share a shard
    unless that would violate the bound, which also holds for duplicate rows and rows with a null id.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.octet_length(text_or_empty()).cast("long") + 1
    key = F.concat(_hex_hash(text_or_empty()), _hex_hash(F.col("doc_id"))).alias("key")
    keyed_docs = (
        docs.withColumn("size", size)
        .drop("shard", "slot")
        .select(F.struct("*").alias("doc"), key)
    )
    keys = docs.select(key, size.alias("size"))
    keys, metrics = materialize_with_metrics(
        keys, largest=F.max("size"), total=F.sum("size")
    )

    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_per_shard = math.ceil(
        max(n_tasks, (metrics["total"] or 0) / MAX_PIECE_BYTES) / n_shards
    )
    while True:
        splitters, row_offsets, ties = _find_splitters(
            keys, n_shards, partitions_per_shard, tolerance, metrics["largest"]
        )
        if not ties:
            break
        keyed_docs, keys = _break_ties(keyed_docs, keys, ties)
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    assigned_docs = keyed_docs.withColumn(
        "piece", _find_splitter_index(splitters, F.col("key"))
    )
    repartitioned = assigned_docs.repartitionById(len(splitters), "piece")
    row_idx = (
        F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key")) - 1
    )
    slot = _constant_array(slot_offsets).cast("array<long>")[F.col("piece")] + row_idx
    shard = F.expr(f"int(piece div {partitions_per_shard})")
    return repartitioned.withColumn("shard", shard).select(
        "doc.*", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Write `shard_by_bytes` output to the new folder `path`, partitioned by shard. Returns the written rows."""
    sharded = shard_by_bytes(docs, n_shards, tolerance)
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _hex_hash(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), HASH_DIGITS, "0")


def _break_ties(
    keyed_docs: DataFrame, keys: DataFrame, ties: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the keys listed in `ties` in both tables. Materializing keeps the nondeterministic salts stable."""
    is_tied = F.col("key").isin(*ties)
    salted_key = F.concat("key", _hex_hash(F.monotonically_increasing_id()))
    salted = materialize(keyed_docs.filter(is_tied).withColumn("key", salted_key))
    return keyed_docs.filter(~is_tied).union(salted), keys.filter(~is_tied).union(
        salted.select("key", "doc.size")
    )


def _find_splitters(
    keys: DataFrame,
    n_shards: int,
    partitions_per_shard: int,
    tolerance: float,
    largest: int,
) -> tuple[list[str], list[int], set[str]]:
    """Return each partition's first key and row offset, and the tied keys that a boundary must split."""
    n_partitions = n_shards * partitions_per_shard
    bins = _histogram(
        keys, [""], digits=max(3, math.ceil(math.log(4 * n_partitions, 16)))
    )
    if not bins:
        return [MAX_KEY_SENTINEL], [0], set()
    total_bytes = sum(bin_.n_bytes for bin_ in bins)
    while True:
        byte_offsets = list(accumulate((bin_.n_bytes for bin_ in bins), initial=0))
        edges, unresolved_bins = [], set()
        for i in range(n_partitions):
            target_offset = total_bytes * i / n_partitions
            bin_idx = bisect_right(byte_offsets, target_offset) - 1
            error, edge = min(
                (abs(byte_offsets[edge] - target_offset), edge)
                for edge in (bin_idx, bin_idx + 1)
            )
            edges.append(edge)
            # A boundary inside a shard only balances tasks, so it can use a looser tolerance.
            max_error = (
                total_bytes / n_partitions / 4
                if i % partitions_per_shard
                else tolerance * total_bytes / n_shards / 2
            )
            if len(_common_prefix(bins[bin_idx])) >= HASH_DIGITS:
                max_error = max(max_error, largest / 2)
            if error > max_error:
                unresolved_bins.add(bins[bin_idx])
        bins_to_refine = {
            bin_ for bin_ in unresolved_bins if bin_.first_key != bin_.last_key
        }
        if not bins_to_refine:
            break
        refined_bins = _histogram(
            keys, [_common_prefix(bin_) for bin_ in bins_to_refine], PROBE_DIGITS
        )
        bins = sorted(
            [bin_ for bin_ in bins if bin_ not in bins_to_refine] + refined_bins
        )
    first_keys = [*(bin_.first_key for bin_ in bins), MAX_KEY_SENTINEL]
    row_offsets = list(accumulate((bin_.n_rows for bin_ in bins), initial=0))
    ties = {bin_.first_key for bin_ in unresolved_bins}
    return (
        [first_keys[edge] for edge in edges],
        [row_offsets[edge] for edge in edges],
        ties,
    )


def _histogram(
    keys: DataFrame, prefixes: Collection[str], digits: int
) -> list[_HistogramBin]:
    """Bin the keys matching each prefix by their next digits. Only one row per bin is collected."""
    prefixes_by_length = defaultdict(list)
    for prefix in prefixes:
        prefixes_by_length[len(prefix)].append(f"'{prefix}'")
    when_clauses = " ".join(
        f"when left(key, {length}) in ({', '.join(quoted)}) then left(key, {length + digits})"
        for length, quoted in prefixes_by_length.items()
    )
    binned_keys = keys.withColumn("cell", F.expr(f"case {when_clauses} end")).filter(
        "cell is not null"
    )
    bins = binned_keys.groupBy("cell").agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(_HistogramBin(*row) for row in bins.drop("cell").collect())


def _common_prefix(bin_: _HistogramBin) -> str:
    return commonprefix([bin_.first_key, bin_.last_key])


def _find_splitter_index(splitters: Sequence[str], key: Column) -> Column:
    """Binary search for the index of the last splitter that does not exceed `key`."""
    strides = [1 << power for power in reversed(range(len(splitters).bit_length()))]
    splitter_array = _constant_array(splitters)
    return F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(splitter_array, idx + stride) <= key, idx + stride
        ).otherwise(idx),
    )


def _constant_array(values: Iterable) -> Column:
    """Build a string array that Catalyst constant-folds into a single literal, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",")
