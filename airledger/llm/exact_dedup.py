"""Exact deduplication with content-defined chunking, using only DataFrame operations.

Texts are split at content-defined boundaries, and each distinct chunk is identified by its hash plus a
variant number that resolves hash collisions. A text's signature (the `recipe` column) is the ordered list
of its chunk identifiers. Two texts are equal if and only if their signatures are equal.

Full documents are never shuffled. Their bytes are shuffled at most once, as bounded-size chunks already
deduplicated map-side, to compare chunks that share a hash. Subsequent aggregations and joins operate on
signatures, which are about 1% of the text size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.corpus import text_or_empty, apply_dedup_results
from airledger.scratch import checkpoint_lookup_table, materialize

# Candidate chunk boundaries follow a period, a newline or 256 characters without either.
SEGMENT_PATTERN = r"[^.\n]{0,255}(?s:.)"

# Average number of segments per chunk. A segment's hash determines whether it ends a chunk.
SEGMENTS_PER_CHUNK = 16
MAX_CHUNK_CHARS = 8_192

Digest = Callable[[Column], Column]


def split_into_chunks(text: Column) -> Column:
    """Split text into an ordered array of content-defined chunks. An edit affects only nearby chunks.

    U+0000 is the chunk delimiter, so it and the escape character U+0001 are escaped first to keep distinct
    texts distinct. Invalid UTF-8 cannot be matched with a regex and is returned as a single chunk.
    """
    escaped = F.replace(
        F.replace(text, F.lit("\1"), F.lit("\1\1")), F.lit("\0"), F.lit("\1\2")
    )
    delimited = F.transform(
        F.regexp_extract_all(escaped, F.lit(SEGMENT_PATTERN), 0),
        lambda segment: F.when(
            F.xxhash64(segment) % SEGMENTS_PER_CHUNK == 0,
            F.concat(segment, F.lit("\0")),
        ).otherwise(segment),
    )
    chunks = F.regexp_extract_all(
        F.concat_ws("", delimited), F.lit(rf"[^\x00]{{1,{MAX_CHUNK_CHARS}}}"), 0
    )
    return F.when(F.is_valid_utf8(text), chunks).otherwise(F.array(text))


def find_exact_duplicates(docs: DataFrame, digest: Digest = F.xxhash64) -> DataFrame:
    """Flag exact duplicates, replacing the `text` column with `keep_id`, `group_size` and `kept`.

    Among the `group_size` rows with identical text, the row with the largest ID (`keep_id`) and any copies
    of it are marked `kept`. A row with a null ID is marked `kept` only if all IDs in its group are null.
    Chunks are hashed with `digest`; a weak hash function affects performance but not correctness.
    """
    signatures = materialize(_build_chunk_signatures(docs, digest))
    groups = signatures.groupBy("recipe").agg(
        F.max("doc.doc_id").alias("last_id"), F.count("*").alias("n_rows")
    )
    keep_id = F.coalesce("last_id", "doc.doc_id")
    return signatures.join(
        checkpoint_lookup_table(groups.filter("n_rows > 1")), "recipe", "left"
    ).select(
        "doc.*",
        keep_id.alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc.doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all original columns. See `apply_dedup_results`."""
    fingerprint = F.xxhash64("text")
    dedup_results = find_exact_duplicates(
        docs.select("doc_id", "text", fingerprint.alias("fingerprint"))
    )
    return apply_dedup_results(docs, dedup_results, fingerprint)


def _build_chunk_signatures(docs: DataFrame, digest: Digest) -> DataFrame:
    """Return each row's pass-through columns as a `doc` struct and its chunk signature as `recipe`.

    A signature holds the chunk hashes, plus the position and variant number of each chunk with a nonzero
    variant. The extra scan for variants is therefore needed only when there are hash collisions.
    """
    doc_struct = (
        F.struct("*").dropFields("text", "keep_id", "group_size", "kept").alias("doc")
    )
    # Include the text hash in the key because `doc_id` may be null or non-unique.
    row_key = F.struct("doc_id", F.xxhash64("text")).alias("row_key")
    texts = docs.select(doc_struct, row_key, text_or_empty().alias("text"))
    chunks = split_into_chunks(F.col("text"))
    exploded_chunks = texts.select(
        "row_key", F.posexplode(chunks).alias("position", "chunk")
    )
    chunks_by_hash = exploded_chunks.groupBy(digest(F.col("chunk"))).agg(
        F.sort_array(F.collect_set("chunk")).alias("all")
    )
    numbered_chunks = chunks_by_hash.select(
        F.posexplode("all").alias("variant", "chunk")
    )
    collisions = checkpoint_lookup_table(numbered_chunks.filter("variant > 0"))

    hashed_docs = texts.select(
        "doc",
        "row_key",
        F.transform(chunks, lambda chunk: digest(chunk)).alias("hashes"),
    )
    if collisions.isEmpty():
        return hashed_docs.select("doc", F.col("hashes").alias("recipe"))
    variants_agg = F.sort_array(F.collect_set(F.struct("position", "variant"))).alias(
        "variants"
    )
    variants = checkpoint_lookup_table(
        exploded_chunks.join(collisions, "chunk").groupBy("row_key").agg(variants_agg)
    )
    return hashed_docs.join(variants, "row_key", "left").selectExpr(
        "doc", "struct(hashes, variants) as recipe"
    )
