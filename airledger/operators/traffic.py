"""Fleet analytics computed from raw message traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import json_values as js
from airledger.functions.times import floor_to_interval, hour_start
from airledger.operators import telemetry
from airledger.operators.messages import (
    CHANNEL_SUFFIXES,
    parse_requests,
    parse_valid_packets,
)
from airledger.operators.ordered import (
    exceeds_task_row_limit,
    add_range_slices,
    add_window_aggregates,
)
from airledger.operators.registry import SLOT_KEY, Registry, get_filled_slots
from airledger.operators.spans import IntervalLookup
from airledger.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_lookup_table,
)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Number of tasks used to merge a scan's per-partition sketches.
SKETCH_MERGERS = 512


def message_key_profile(node_messages: DataFrame) -> DataFrame:
    """Profile the JSON keys and value types in messages, to detect firmware changes early."""
    entries = js.with_parsed_json(node_messages.dropDuplicates(["seq"]), "body").select(
        "kind",
        "sender",
        "received_at",
        F.explode(js.get_fields()).alias("json_key", "value"),
    )
    return (
        entries.groupBy(
            "kind",
            "json_key",
            js.json_type(F.col("value")).alias("json_type"),
            "sender",
        )
        .agg(
            F.expr("count(*) as n_messages"),
            F.expr("min(received_at) as first_seen"),
            F.expr("max(received_at) as last_seen"),
        )
        .groupBy("kind", "json_key", "json_type")
        .agg(
            F.expr("sum(n_messages) as n_messages"),
            F.expr("count(sender) as n_senders"),
            F.expr("min(first_seen) as first_seen"),
            F.expr("max(last_seen) as last_seen"),
        )
    )


def unregistered_channels(
    node_messages: DataFrame, nodes: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Find channels in accepted packets that ingestion dropped because no sensor was registered."""
    registry = Registry.from_export(nodes, sensors).after(parse_requests(node_messages))
    packets = telemetry.get_accepted_packets(
        telemetry.validate_packets(node_messages, registry)
    )
    return (
        packets.select(
            "node_id",
            "node_name",
            "seq",
            F.explode(F.map_keys(js.get_fields())).alias("key"),
        )
        .filter(F.col("key").rlike(rf"^S\d+({'|'.join(CHANNEL_SUFFIXES.values())})\z"))
        .withColumn("name", F.expr("substring_index(key, '_', 1) || '_ID'"))
        .join(
            checkpoint_lookup_table(get_filled_slots(registry.sensors)),
            SLOT_KEY,
            "left",
        )
        .filter("since is null or since > seq")
        .groupBy("node_name", F.col("name").alias("sensor_name"))
        .agg(
            F.expr("count(distinct seq) as n_packets"),
            F.expr("min(seq) as first_seq"),
            F.expr("max(seq) as last_seq"),
        )
    )


def late_readings_across_swaps(
    node_messages: DataFrame, nodes: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Find replacement sensors assigned late-arriving readings measured before their installation."""
    registry = Registry.from_export(nodes, sensors).after(parse_requests(node_messages))
    packets = telemetry.get_accepted_packets(
        telemetry.validate_packets(node_messages, registry)
    )
    swaps = (
        node_messages.filter("kind = 'replace'")
        .selectExpr("seq as opened_seq", "received_at as swapped_at")
        .distinct()
    )
    replacement_sensors = registry.sensors.join(swaps, "opened_seq").selectExpr(
        "node_id", "name as sensor_name", "opened_seq", "retired_seq", "swapped_at"
    )
    return (
        IntervalLookup(replacement_sensors, ["node_id"], "opened_seq", "retired_seq")
        .covering(packets, "seq")
        .withColumn("early_ts", F.expr("if(sensor_ts < swapped_at, sensor_ts, null)"))
        .groupBy("opened_seq", "sensor_name", "node_name", "swapped_at")
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("count(early_ts) as n_early"),
            F.expr("min(early_ts) as first_early_ts"),
            F.expr("max(early_ts) as last_early_ts"),
        )
        .filter("n_early > 0")
    )


def build_node_location_history(
    node_messages: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build each node's location intervals with packet counts. The registry keeps only the latest location."""
    registrations = parse_requests(node_messages.filter("kind = 'register'")).filter(
        "reason is null"
    )
    stored_nodes = nodes.filter("node_name is not null").withColumn(
        "seq", F.lit(None).cast("bigint")
    )
    columns = ["node_name", "seq", "lat", "lon"]
    node_key = ["node_name"]
    locations, metrics = checkpoint_with_metrics(
        stored_nodes.select(*columns).union(registrations.select(*columns).distinct()),
        n=F.count("*"),
    )
    locations = add_range_slices(
        locations, node_key, ["seq"], needed=exceeds_task_row_limit(metrics["n"])
    )
    changes = add_window_aggregates(
        locations,
        node_key,
        ["seq"],
        max_before={"before": F.struct("seq", "lat", "lon")},
    )
    changes = checkpoint(
        changes.filter("before is null or lat != before.lat or lon != before.lon")
    )
    changes = checkpoint(
        add_window_aggregates(
            changes, node_key, ["seq"], sum_before={"n_before": F.lit(1)}
        )
    )

    interval_key = ["node_name", "stay_no"]
    interval_starts = changes.selectExpr(
        "node_name", "n_before + 1 as stay_no", "lat", "lon", "seq as from_seq"
    )
    interval_ends = changes.selectExpr(
        "node_name", "n_before as stay_no", "seq as to_seq"
    )
    intervals = interval_starts.join(interval_ends, interval_key, "left")
    packets = parse_valid_packets(node_messages).select("node_name", "seq").distinct()
    packet_counts = (
        IntervalLookup(intervals, node_key, "from_seq", "to_seq")
        .covering(packets, "seq")
        .groupBy(*interval_key)
        .agg(F.count("*").alias("n_packets"))
    )
    return intervals.join(packet_counts, interval_key, "left").fillna({"n_packets": 0})


def approx_reporting_nodes(node_messages: DataFrame) -> DataFrame:
    """Estimate the distinct nodes and samples per hour, per day and overall, from hourly HLL sketches."""
    hash_exprs = {
        "nodes": "xxhash64(node_name)",
        "samples": "xxhash64(node_name, epoch_millis)",
    }
    hourly_sketches = (
        parse_valid_packets(node_messages)
        .groupBy(hour_start("received_at").alias("hour"))
        .agg(
            *(
                F.hll_sketch_agg(F.expr(hash_expr), DISTINCT_SKETCH_BITS).alias(name)
                for name, hash_expr in hash_exprs.items()
            )
        )
    )
    return (
        hourly_sketches.withColumn("day", F.date_trunc("day", "hour"))
        .rollup("day", "hour")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
                for name in hash_exprs
            )
        )
        .selectExpr(
            "case when day is null then 'all' when hour is null then 'day' else 'hour' end as grain",
            "coalesce(hour, day) as period_start",
            "n_nodes",
            "n_samples",
        )
    )


def approx_heavy_senders(node_messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every sender with at least `share` of the delivered rows, and none with under half of that.

    A single pass builds fixed-size frequent-items sketches, which are merged in two stages, so shuffle
    size is independent of fleet size. The sketch error stays below `share / 20`, and the filter
    threshold is midway between the two guaranteed bounds.
    """
    max_items_tracked = round(80 / share)
    k = round(2 / share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        node_messages.filter("sender is not null")
        .select("sender", (F.spark_partition_id() % SKETCH_MERGERS).alias("merger"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(sender, {max_items_tracked}) as sketch"),
            F.expr("count(*) as n"),
        )
        # Unlike a global aggregation, grouping by a constant returns no row for empty input.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"{top_k_sql} as top"), F.expr("sum(n) as total"))
        .selectExpr("inline(top)", "total")
        .filter(f"count >= {0.75 * share} * total")
        .selectExpr("item as sender", "count as n_rows")
    )


def merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each sender's partial sessions that are at most `gap_seconds` apart.

    Partial sessions starting in the same `gap_seconds` time bucket always belong to one session.
    Pre-aggregating them limits the session window's input to a few hundred rows per sender per day,
    regardless of message volume.
    """
    agg_exprs = [
        F.expr("min(session_start) as session_start"),
        F.expr("max(session_end) as session_end"),
        F.expr("sum(n_messages) as n_messages"),
        F.expr("sum(n_packets) as n_packets"),
    ]
    pre_aggregated = partial_sessions.groupBy(
        "sender", floor_to_interval("session_start", gap_seconds)
    ).agg(*agg_exprs)
    duration_micros = "unix_micros(session_end) - unix_micros(session_start)"
    gap_duration = F.expr(
        f"make_interval(0, 0, 0, 0, 0, 0, ({duration_micros}) * 0.000001 + {gap_seconds})"
    )
    sessions = pre_aggregated.groupBy(
        "sender", F.session_window("session_start", gap_duration)
    ).agg(*agg_exprs)
    return sessions.drop("session_window")
