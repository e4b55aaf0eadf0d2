"""Detect and correct node clock errors using packet arrival times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import whole_seconds_between
from airledger.operators.ordered import has_skewed_group, get_values_at_ranks
from airledger.scratch import checkpoint_lookup_table

# A larger gap between reported and arrival time indicates a clock that was unset or off by years.
MAX_CLOCK_ERROR = timedelta(days=30)


def reported_timestamp() -> Column:
    """Return a stored packet's timestamp as reported by its node, before any repair."""
    return F.coalesce("original_ts", "sensor_ts")


def with_clock_repairs(
    packets: DataFrame, max_error: timedelta = MAX_CLOCK_ERROR
) -> DataFrame:
    """Add each stored packet's corrected timestamp `true_ts` and the type of `repair` applied.

    - 'arrival': the clock error exceeds `max_error`, so arrival time is the best estimate.
    - 'shifted': the node's median delay is negative, meaning its clock runs ahead. All its remaining
      packets are shifted back by that offset.
    - 'none': the reported time is kept. A lagging clock is indistinguishable from network latency.
    """
    delays = packets.withColumn(
        "delay", whole_seconds_between(reported_timestamp(), "insert_ts")
    )
    has_invalid_clock = F.abs("delay") > max_error.total_seconds()
    median_delays = get_values_at_ranks(
        delays.filter(~has_invalid_clock),
        ["node_id"],
        "delay",
        {"shift": "(n + 1) div 2"},
        in_slices=has_skewed_group(packets, ["node_id"]),
    )
    clock_offsets = checkpoint_lookup_table(
        median_delays.filter("shift < 0").select("node_id", "shift")
    )
    shifted_ts = F.timestamp_add("second", F.zeroifnull("shift"), reported_timestamp())
    return delays.join(clock_offsets, "node_id", "left").select(
        *packets.columns,
        F.when(has_invalid_clock, F.col("insert_ts"))
        .otherwise(shifted_ts)
        .alias("true_ts"),
        F.when(has_invalid_clock, "arrival")
        .when(F.isnotnull("shift"), "shifted")
        .otherwise("none")
        .alias("repair"),
    )
