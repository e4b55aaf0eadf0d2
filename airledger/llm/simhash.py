"""Near-duplicate detection by SimHash, with bit-sliced comparison.

1. Compute a 64-bit fingerprint per text and deduplicate them, so exact duplicates add no comparisons.
2. Bucket the fingerprints on `radius + 1` disjoint bit masks. Any two within Hamming distance `radius`
   match on at least one mask, so they share a bucket. Oversized buckets are split recursively on the
   bits that still vary within them. No pair is missed, and no bucket exceeds a fixed size.
3. Each task compares the fingerprints in its buckets, 64 at a time, and emits a spanning forest.
4. Merge the forests with connected components.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.corpus import split_batches, text_bytes, apply_dedup_results
from airledger.operators.graphs import connected_components
from airledger.scratch import checkpoint_lookup_table, materialize

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
MAX_BUCKET = 2_048

# Mask n has the bits for lanes n and above set.
_LANE_SUFFIX_MASKS = np.array(
    [(1 << 64) - (1 << lane) for lane in range(65)], np.uint64
).view(np.int64)


def fingerprint(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than `shingle_words` words is a single shingle,
    and a text with no words has fingerprint 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        return _pack_bits(
            2 * _unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes)
        )[0]

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return simhash(text_bytes(column))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `group_size` and `kept` for each row.

    A group is a connected component of fingerprints linked within Hamming distance `radius`. The row with
    the smallest id, `component_id`, is marked `kept`, as are any duplicates of that row. A row with a null
    id is marked `kept` only if every id in its group is null. Texts without words form a regular group.
    """
    doc_hashes = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    agg_exprs = [F.min("first_id").alias("first_id"), F.sum("n_rows").alias("n_rows")]
    singletons = doc_hashes.selectExpr(
        "fingerprint", "doc_id as first_id", "1L as n_rows"
    )
    fingerprints = materialize(singletons.groupBy("fingerprint").agg(*agg_exprs))
    components = connected_components(
        build_similarity_edges(fingerprints, radius)
    ).toDF("fingerprint", "component")
    duplicates = fingerprints.join(components, "fingerprint", "left").filter(
        "n_rows > 1 or component is not null"
    )
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = checkpoint_lookup_table(duplicates.groupBy("component").agg(*agg_exprs))
    membership = checkpoint_lookup_table(
        duplicates.select("fingerprint", "component").join(groups, "component")
    )
    doc_groups = doc_hashes.join(membership, "fingerprint", "left").selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(first_id, doc_id) as component_id",
        "coalesce(n_rows, 1L) as group_size",
    )
    return doc_groups.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns; see `apply_dedup_results`."""
    dedup_results = find_near_duplicates(docs, shingle_words, radius)
    return apply_dedup_results(docs, dedup_results, fingerprint("text", shingle_words))


def build_similarity_edges(
    fingerprints: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Build edges over distinct `fingerprint` values, with the same connectivity as all pairs within `radius`."""
    if max_bucket < 1 << radius:
        raise ValueError(
            f"a radius of {radius} needs buckets of at least {1 << radius} fingerprints"
        )
    to_split = fingerprints.select(
        "fingerprint",
        F.lit(0).alias("bucket"),
        _split_bit_masks(F.lit(-1).cast("long"), radius),
    )
    finalized_members = []
    while True:
        masked = to_split.select(
            "fingerprint", "bucket", F.explode("masks").alias("mask")
        )
        members = masked.selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) as bucket", "fingerprint"
        )
        buckets = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) as varying"),
        )
        oversized = buckets.filter(F.col("size") > max_bucket).select(
            "bucket", _split_bit_masks(F.col("varying"), radius)
        )
        oversized = checkpoint_lookup_table(oversized)
        if oversized.isEmpty():
            break
        finalized_members.append(members.join(oversized, "bucket", "left_anti"))
        to_split = materialize(members.join(oversized, "bucket"))

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_ids, values in _rebatch_by_bucket(batches):
            roots = _find_component_roots(
                len(values), *find_close_pairs(values, bucket_ids, radius)
            )
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[has_parent], "b": values[roots[has_parent]]}
            )

    members = reduce(DataFrame.unionByName, finalized_members, members)
    return (
        members.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(build_forests, "a long, b long")
    )


def find_close_pairs(
    values: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs in the same bucket within Hamming distance `radius`. `bucket_ids` must be sorted.

    The values are bit-sliced in blocks of 64: a word of bit plane b holds bit b of a whole block, one
    value per lane. Each value is compared with the blocks that hold the rest of its bucket. The distance
    counters are also bit-sliced, and a carry-save adder consumes two planes at a time. The counters are
    initialised to overflow just past the radius, and a block is pruned once all its lanes have overflowed.
    """
    planes = _pack_bits(_unpack_bits(np.pad(values, (0, -len(values) % 64))).T).reshape(
        64, -1
    )
    starts = np.arange(len(values)) + 1
    ends = bucket_ids.searchsorted(bucket_ids, side="right")
    n_blocks = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    probe = np.repeat(np.arange(len(values)), n_blocks)
    block = (
        starts[probe] // 64
        + np.arange(len(probe))
        - (np.cumsum(n_blocks) - n_blocks)[probe]
    )
    first_lane, end_lane = (
        np.clip(bound[probe] - 64 * block, 0, 64) for bound in (starts, ends)
    )
    active_lanes = _LANE_SUFFIX_MASKS[first_lane] & ~_LANE_SUFFIX_MASKS[end_lane]
    digits = range(max(radius.bit_length(), 1))
    counter = [np.full(len(probe), -(~radius >> digit & 1)) for digit in digits]

    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane, block] ^ -(values[probe] >> plane & 1)
            for plane in (bit, bit + 1)
        )
        partial_sum = counter[0] ^ diff_a
        counter[0], carry = (
            partial_sum ^ diff_b,
            counter[0] & diff_a | partial_sum & diff_b,
        )
        for digit in digits[1:]:
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        active_lanes &= ~carry
        if not active_lanes.all():
            active_idx = np.flatnonzero(active_lanes)
            probe, block, active_lanes, *counter = (
                array[active_idx] for array in (probe, block, active_lanes, *counter)
            )
    match_idx, lane = np.nonzero(_unpack_bits(active_lanes))
    return probe[match_idx], 64 * block[match_idx] + lane


def _split_bit_masks(varying_bits: Column, radius: int) -> Column:
    """Distribute the set bits of `varying_bits` round-robin across `radius + 1` disjoint masks."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(mask_idx: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, idx: idx % (radius + 1) == mask_idx)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(radius + 1))).alias("masks")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch bucket-sorted input into two-row arrays (bucket ids, fingerprints) without splitting a bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_buckets, buffer = np.hsplit(
            buffer, [buffer[0].searchsorted(buffer[0, -1])]
        )
        yield complete_buckets
    yield buffer


def _find_component_roots(
    n_values: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each index to the smallest index in its connected component, given edges (`src`, `dst`)."""
    roots = np.arange(n_values)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each consecutive group of 64 bits into an int64 word."""
    return np.packbits(bits, bitorder="little").view(np.int64)
