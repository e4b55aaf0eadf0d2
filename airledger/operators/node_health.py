"""Completeness and latency metrics for node packet delivery."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import (
    floor_to_interval,
    hour_start,
    month_start,
    whole_seconds_between,
)
from airledger.operators.ordered import (
    has_skewed_group,
    add_range_slices,
    add_window_aggregates,
    get_values_at_ranks,
)

# A node sends one packet every ten seconds.
CADENCE_SECONDS = 10
EXPECTED_PACKETS_PER_DAY = 86_400 // CADENCE_SECONDS


def node_outages(packets: DataFrame, longer_than_seconds: int = 3600) -> DataFrame:
    """Find gaps exceeding `longer_than_seconds` between a node's consecutive sensor timestamps.

    An outage cannot fit inside a time bucket as long as the threshold, so packets are first aggregated
    to the earliest and latest timestamp of each bucket.
    """
    bucket = floor_to_interval("sensor_ts", longer_than_seconds).alias("period")
    bucket_bounds = (
        packets.groupBy("node_id", bucket)
        .agg(F.min("sensor_ts").alias("next_ts"), F.max("sensor_ts").alias("latest"))
        .withColumn("slice", month_start("period"))
    )
    return (
        add_window_aggregates(
            bucket_bounds, ["node_id"], ["period"], max_before={"last_ts": "latest"}
        )
        .filter(f"next_ts > last_ts + interval {longer_than_seconds} seconds")
        .withColumn("gap_seconds", whole_seconds_between("last_ts", "next_ts"))
        .selectExpr(
            "node_id",
            "last_ts",
            "next_ts",
            "gap_seconds",
            f"gap_seconds div {CADENCE_SECONDS} - 1 as missed_packets",
        )
    )


def node_daily_coverage(
    nodes: DataFrame, packets: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the fraction of ten-second ticks with a packet per node and day, including empty days."""
    tick = floor_to_interval("sensor_ts", CADENCE_SECONDS).alias("tick")
    daily_counts = (
        packets.filter(
            f"sensor_ts >= date'{first_day}' and sensor_ts < date'{last_day}' + 1"
        )
        .groupBy("node_id", hour_start("sensor_ts").alias("hour"))
        .agg(F.count("*").alias("n_packets"), F.count_distinct(tick).alias("n_ticks"))
        .groupBy("node_id", F.to_date("hour").alias("event_date"))
        .agg(
            F.expr("sum(n_packets) as n_packets"),
            F.expr("sum(n_ticks) as n_ticks"),
            F.expr("count(*) as n_hours"),
        )
    )
    date_spine = f"explode(sequence(date'{first_day}', date'{last_day}', interval 1 day)) as event_date"
    return (
        nodes.selectExpr("node_id", date_spine, "node_name")
        .join(daily_counts, ["node_id", "event_date"], "left")
        .fillna(0, ["n_packets", "n_ticks", "n_hours"])
        .selectExpr("*", f"n_ticks / {EXPECTED_PACKETS_PER_DAY} as coverage")
    )


def packet_lateness(packets: DataFrame) -> DataFrame:
    """Return exact delivery delay quantiles and counts of future-dated and out-of-order packets per node."""
    node_key = ["node_id"]
    arrival_order = ["packet_id"]
    delays = packets.select(
        *node_key,
        *arrival_order,
        "sensor_ts",
        whole_seconds_between("sensor_ts", "insert_ts").alias("delay"),
    )
    is_skewed = has_skewed_group(packets, node_key)
    ranks = {"median_delay": "(n + 1) div 2", "p95_delay": "(95 * n + 99) div 100"}
    quantiles = get_values_at_ranks(delays, node_key, "delay", ranks, is_skewed)
    by_arrival = add_range_slices(delays, node_key, arrival_order, is_skewed)
    arrival_stats = (
        add_window_aggregates(
            by_arrival, node_key, arrival_order, max_before={"newest": "sensor_ts"}
        )
        .groupBy(*node_key)
        .agg(
            F.expr("max(delay) as max_delay"),
            F.expr("count_if(delay < 0) as n_ahead"),
            F.expr("count_if(sensor_ts < newest) as n_out_of_order"),
        )
    )
    return quantiles.withColumnRenamed("n", "n_packets").join(arrival_stats, node_key)
