"""Convert messages to packets and readings, using the registry state as of each message's arrival."""

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import json_values as js
from airledger.functions.numbers import round_half_away_from_zero
from airledger.functions.times import round_to_second
from airledger.operators.copies import deduplicate_by_first_arrival, with_row_ids
from airledger.operators.messages import (
    CHANNEL_SUFFIXES,
    MIN_CHANNEL_BYTES,
    packet_attrs,
    parse_packets,
)
from airledger.operators.registry import (
    MAX_INLINE_SLOTS,
    SensorAssignments,
    Registry,
    split_directory_by_layout,
)
from airledger.operators.spans import LOWEST
from airledger.scratch import Spool, checkpoint_lookup_table
from airledger.tables import REJECTED_MESSAGES

IS_UNKNOWN_NODE = "node_id is null or created_seq > seq"

# One more slot than the body can hold. If that many are filled, at least one channel must be missing,
# so a node's remaining slots never affect validation, however many its sender has registered.
REQUIRED_SLOTS_SQL = f"int(octet_length(body) div {MIN_CHANNEL_BYTES}) + 1"

# Salt each node's rows by hour across this many tasks, to avoid skew from a high-volume sender.
SALT_BUCKETS = 8


def validate_packets(messages: DataFrame, registry: Registry) -> DataFrame:
    """Deduplicate messages by seq, parse the packets and validate them against the registry.

    `registry` must already include the registrations and replacements in `messages`. In addition to
    the rejection reasons of `parse_packets`, `unknown_node` marks a node that was neither imported nor
    registered at arrival, and `bad_channel` marks an active sensor missing one of its three values.
    Adds `node_id`, `attrs` and `channels`, which holds the values of each filled slot.
    """
    return _validate_against_directory(
        messages.dropDuplicates(["seq"]), _build_directory(messages, registry)
    )


def spool_packets(
    spool: Spool, messages: DataFrame, registry: Registry, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Validate packets as in `validate_packets`, apply `drop_unneeded_text` and spool them for reuse.

    Bodies are parsed during the scan and never shuffled. Deduplication happens afterwards, so the
    metrics computed from `metric_exprs` include replayed messages.
    """
    packets = drop_unneeded_text(
        _validate_against_directory(messages, _build_directory(messages, registry))
    )
    packets, metrics = spool.add(with_row_ids(packets), **metric_exprs)
    return deduplicate_by_first_arrival(packets, ["seq"]), metrics


def _validate_against_directory(messages: DataFrame, directory: DataFrame) -> DataFrame:
    nodes, layouts = split_directory_by_layout(directory)
    packets = (
        parse_packets(messages)
        .join(nodes, "node_name", "left")
        .join(layouts, "layout", "left")
    )
    n_filled = "size(slots) - size(filter(filled_seqs, since -> since > seq))"
    packets = packets.withColumn(
        "slots", F.expr(f"slice(slots, 1, least({n_filled}, {REQUIRED_SLOTS_SQL}))")
    )
    # Access the field map within a single expression so that it is never copied into a row.
    packets = packets.select(
        "*", F.inline(F.transform(F.array(js.get_fields()), _parse_packet_contents))
    )
    is_numeric = " and ".join(
        f"abs(channel.{name}) < {js.NUMBER_LIMIT}d" for name in CHANNEL_SUFFIXES
    )
    reason = F.expr(f"""case
            when reason is not null then reason
            when {IS_UNKNOWN_NODE} then 'unknown_node'
            when exists(channels, channel -> ({is_numeric}) is not true) then 'bad_channel'
        end""")
    temp_columns = "epoch_millis", "created_seq", "layout", "filled_seqs", "slots"
    return packets.withColumn("reason", reason).drop(*temp_columns)


def validate_requests(
    requests: DataFrame, registry: Registry, watermark_seq: int = LOWEST
) -> DataFrame:
    """Deduplicate the output of `parse_requests` by seq and validate it against the registry.

    Adds the rejection reasons `unknown_node` and `out_of_order`. The latter marks a request below
    `watermark_seq`, up to which an earlier run has already written the registry's history.
    """
    reason = F.expr(f"""case
            when reason is not null then reason
            when seq < {watermark_seq}L then 'out_of_order'
            when {IS_UNKNOWN_NODE} then 'unknown_node'
        end""")
    nodes = registry.directory.drop("slots")
    return (
        requests.dropDuplicates(["seq"])
        .join(nodes, "node_name", "left")
        .withColumn("reason", reason)
    )


def get_rejected_messages(*validated_dfs: DataFrame) -> DataFrame:
    """Return the messages that have a rejection `reason`, conformed to the quarantine schema."""
    dated_dfs = (
        df.withColumn("received_date", F.to_date("received_at")) for df in validated_dfs
    )
    return reduce(DataFrame.union, map(REJECTED_MESSAGES.conform, dated_dfs)).filter(
        "reason is not null"
    )


def get_malformed_envelopes(messages: DataFrame) -> DataFrame:
    """The landed lines that had no seq or no arrival time, with the reason `bad_envelope`."""
    return (
        messages.filter("seq is null")
        .distinct()
        .withColumn("reason", F.lit("bad_envelope"))
    )


def drop_unneeded_text(packets: DataFrame) -> DataFrame:
    """Shrink validated packets by dropping `document` and keeping `body` only for rejected rows."""
    return packets.withColumn("body", F.expr("if(reason is null, null, body)")).drop(
        "document"
    )


def get_accepted_packets(packets: DataFrame, id_offset: int = 0) -> DataFrame:
    """Return the valid packets to store. Their ids, `seq + id_offset`, increase in arrival order."""
    return packets.filter("reason is null").withColumns(
        {
            "packet_id": F.col("seq") + id_offset,
            "insert_ts": round_to_second("received_at"),
            "event_date": F.to_date("sensor_ts"),
        }
    )


def extract_readings(packets: DataFrame, assignments: SensorAssignments) -> DataFrame:
    """Return one row per accepted packet and sensor that was active when the packet arrived.

    Sensors are matched by arrival order, not event time. Keeps the packet's columns and adds
    `sensor_id`, `r1`, `r2` and `volt`.
    """
    # Without the merge hint, Spark might broadcast the packets based on their compressed size.
    with_history = packets.hint("merge").join(
        checkpoint_lookup_table(assignments.histories()), "node_id"
    )
    return _extract_inline_readings(with_history).unionByName(
        _extract_busy_node_readings(packets, assignments).drop("description")
    )


def extract_salted_readings(
    packets: DataFrame, assignments: SensorAssignments
) -> list[DataFrame]:
    """Return the `extract_readings` rows plus the sensor `description`, as DataFrames with disjoint nodes.

    Most packets are repartitioned by `node_id` and `lane`, a salt derived from the hour, before being
    exploded. Grouping by these two columns then avoids shuffling individual readings.
    """
    packets = packets.withColumn("lane", F.hour("sensor_ts") % SALT_BUCKETS)
    salts = F.expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
    histories = assignments.histories("description").withColumn("lane", salts)
    with_history = packets.repartition("node_id", "lane").join(
        histories.hint("merge"), ["node_id", "lane"]
    )
    return [
        _extract_inline_readings(with_history),
        _extract_busy_node_readings(packets, assignments),
    ]


def _extract_inline_readings(packets: DataFrame) -> DataFrame:
    """Extract readings from packets already joined to their node's sensor `history`."""
    active_sensors = "filter(history, sensor -> (seq between sensor.opened_seq and sensor.retired_seq) is not false)"
    readings = packets.withColumn("names", F.col("channels.name")).selectExpr(
        "*", f"inline({active_sensors})"
    )
    channel = "get(channels, int(array_position(names, name)) - 1)"
    value_exprs = (f"{channel}.{name} as {name}" for name in CHANNEL_SUFFIXES)
    readings = readings.selectExpr("* except (history, names, channels)", *value_exprs)
    return readings.withColumn("r2", round_half_away_from_zero("r2"))


def _extract_busy_node_readings(
    packets: DataFrame, assignments: SensorAssignments
) -> DataFrame:
    packets = packets.join(assignments.busy_nodes, "node_id", "left_semi")
    channels = packets.selectExpr("* except (channels)", "inline(channels)")
    return assignments.spans.covering(channels, "seq").withColumn(
        "r2", round_half_away_from_zero("r2")
    )


def _build_directory(messages: DataFrame, registry: Registry) -> DataFrame:
    """Return a node directory with enough slots to validate these messages."""
    if registry.directory.filter(F.size("slots") == MAX_INLINE_SLOTS).isEmpty():
        return registry.directory
    packets = messages.filter("kind = 'packet'")
    return registry.directory_with(
        packets.selectExpr(f"coalesce(max({REQUIRED_SLOTS_SQL}), 1)").first()[0]
    )


def _parse_packet_contents(fields: Column) -> Column:
    """Parse a packet's `attrs` and the `channels` for its node's `slots` that were filled at arrival."""

    def parse_channel(slot: Column) -> Column:
        values = (
            js.parse_number(fields[slot[name]]).alias(name) for name in CHANNEL_SUFFIXES
        )
        return F.struct(slot["name"].alias("name"), *values)

    channels = F.transform("slots", parse_channel)
    return F.struct(channels.alias("channels"), packet_attrs(fields).alias("attrs"))
