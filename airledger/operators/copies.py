"""Deduplicate wide rows by first arrival, shuffling only their keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.scratch import checkpoint_lookup_table


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row_id` to distinguish duplicates. IDs are stable only once the rows are written."""
    return df.withColumn("row_id", F.monotonically_increasing_id())


def deduplicate_by_first_arrival(
    df: DataFrame, keys: list[str], taken: DataFrame | None = None
) -> DataFrame:
    """Keep one row with the lowest `seq` per key, excluding keys already in `taken`.

    `df` must have been written after `with_row_ids`, and keys must be non-null. The lookup table
    contains only duplicate keys, which avoids shuffling the full rows.
    """
    candidates = df.select(*dict.fromkeys([*keys, "seq", "row_id"]))
    if taken is not None:
        candidates = candidates.unionByName(
            taken.select(*keys), allowMissingColumns=True
        )
    first_row_id = F.expr(
        "if(count(row_id) = count(*), min_by(row_id, seq), -1) as winner"
    )
    duplicate_keys = (
        candidates.groupBy(*keys)
        .agg(F.expr("count(*) as n"), first_row_id)
        .filter("n > 1")
        .drop("n")
    )
    joined = df.join(checkpoint_lookup_table(duplicate_keys), keys, "left")
    return joined.filter("winner is null or winner = row_id").drop("winner", "row_id")
