"""Streaming jobs that monitor message traffic from both registered and unregistered nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions import json_values as js
from airledger.operators.copies import deduplicate_by_first_arrival, with_row_ids
from airledger.operators.messages import parse_valid_packets
from airledger.operators.traffic import merge_sessions
from airledger.plans.message_log import ProcessedMessageLog
from airledger.scratch import (
    Spool,
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
)
from airledger.sources.envelopes import MESSAGE_FILES
from airledger.store import (
    Store,
    append,
    can_write_in_bulk,
    collect_partition_names,
    replace,
)
from airledger.streaming.run import Run
from airledger.tables import Table

NODE_STATUS = Table(
    "node_status",
    {
        "node_name": "string",
        "n_packets": "bigint",
        "last_received_at": "timestamp",
        "sensor_ts": "timestamp",
        "seq": "bigint",
        "t": "double",
        "rh": "double",
        "iaq": "double",
    },
)

SAMPLES = Table(
    "samples",
    {
        "seq": "bigint",
        "node_name": "string",
        "sensor_ts": "timestamp",
        "received_at": "timestamp",
        "body": "string",
        "epoch_millis": "double",
        "event_date": "date",
    },
    partition="event_date",
)

SENDER_SESSIONS = Table(
    "sender_sessions",
    {
        "sender": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "n_messages": "bigint",
        "n_packets": "bigint",
        "end_date": "date",
    },
    partition="end_date",
)

# All windows are retained, since a late packet can trigger or clear an alert in any of them.
IAQ_WINDOWS = Table(
    "iaq_windows",
    {
        "node_name": "string",
        "window_start": "timestamp",
        "n_packets": "bigint",
        "sum_iaq": "double",
        "max_iaq": "double",
        "event_date": "date",
    },
    partition="event_date",
)

IAQ_ALERTS = Table(
    "iaq_alerts",
    {
        "node_name": "string",
        "window_start": "timestamp",
        "n_packets": "bigint",
        "mean_iaq": "double",
        "max_iaq": "double",
        "event_date": "date",
    },
    partition="event_date",
)


def stream_node_status(store: Store, folder: str, run: Run) -> StreamingQuery:
    """Maintain `node_status` with each node's traffic statistics and latest readings by sensor time."""
    reading_cols = ["sensor_ts", "seq", "t", "rh", "iaq"]

    def process_batch(store: Store, batch: DataFrame) -> None:
        message_log = ProcessedMessageLog(store, NODE_STATUS.name)
        packets = message_log.admit(batch)
        updates = packets.selectExpr(
            "node_name",
            "1L as n_packets",
            "received_at as last_received_at",
            *reading_cols,
        )
        status = (
            store.read(NODE_STATUS)
            .unionByName(updates)
            .groupBy("node_name")
            .agg(
                F.sum("n_packets").alias("n_packets"),
                F.max("last_received_at").alias("last_received_at"),
                F.max(F.struct(*reading_cols)).alias("newest"),
            )
        )
        store.commit(
            replace(NODE_STATUS, status.select("*", "newest.*")),
            message_log.record(packets),
        )

    packets = _read_packet_stream(store, folder, run).select(
        "node_name", "received_at", *reading_cols
    )
    return run.start(packets, store, process_batch)


def stream_drop_resent(store: Store, folder: str, run: Run) -> StreamingQuery:
    """Deduplicate packets by node and timestamp, appending only the first arrival to `samples`."""
    dedup_key = ["node_name", "epoch_millis"]

    def process_batch(store: Store, batch: DataFrame) -> None:
        with Spool(store.spark) as spool:
            batch = with_row_ids(batch.withColumn("event_date", F.to_date("sensor_ts")))
            batch, metrics = spool.add(
                batch, days=collect_partition_names("event_date")
            )
            batch_keys = broadcast_if_small(batch.select(*dedup_key))
            existing_samples = store.read(SAMPLES, metrics["days"]).join(
                batch_keys, dedup_key, "left_semi"
            )
            new_samples = deduplicate_by_first_arrival(
                batch, dedup_key, taken=existing_samples
            )
            store.commit(
                append(SAMPLES, new_samples, in_bulk=can_write_in_bulk(metrics["days"]))
            )

    packets = _read_packet_stream(store, folder, run).select(
        *dedup_key, "sensor_ts", "seq", "received_at", "body"
    )
    return run.start(packets, store, process_batch)


def stream_sender_sessions(
    store: Store, folder: str, run: Run, gap_seconds: int = 300
) -> StreamingQuery:
    """Sessionize each device's messages into `sender_sessions`, splitting on gaps over `gap_seconds`."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        message_log = ProcessedMessageLog(store, SENDER_SESSIONS.name)
        messages = message_log.admit(batch)
        cutoff_expr = f"string(date(min(received_at) - interval {gap_seconds} seconds))"
        [cutoff_date] = messages.selectExpr(cutoff_expr).first()
        if cutoff_date is None:
            return
        # Sessions that ended before the cutoff date cannot be affected by this batch.
        affected_dates = [
            day for day in store.partitions(SENDER_SESSIONS) if day >= cutoff_date
        ]
        new_sessions = messages.selectExpr(
            "sender",
            "received_at as session_start",
            "received_at as session_end",
            "1L as n_messages",
            "bigint(kind <=> 'packet') as n_packets",
        )
        unmerged = (
            store.read(SENDER_SESSIONS, affected_dates)
            .drop("end_date")
            .unionByName(new_sessions)
        )
        sessions = merge_sessions(unmerged, gap_seconds).withColumn(
            "end_date", F.to_date("session_end")
        )
        store.commit(
            replace(SENDER_SESSIONS, sessions, affected_dates),
            message_log.record(messages),
        )

    messages = MESSAGE_FILES.stream(store.spark, folder)
    return run.start(
        messages.dropna(subset=["seq", "sender"]).drop("body"), store, process_batch
    )


def stream_iaq_alerts(
    store: Store, folder: str, run: Run, threshold: float = 150.0, min_packets: int = 3
) -> StreamingQuery:
    """Maintain `iaq_alerts` with the 15-minute sliding windows where a node's mean IAQ exceeds `threshold`."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        message_log = ProcessedMessageLog(store, IAQ_ALERTS.name)
        packets = message_log.admit(batch)
        updates = packets.withColumn(
            "window", F.window("sensor_ts", "15 minutes", "5 minutes")
        ).selectExpr(
            "node_name",
            "window.start as window_start",
            "1L as n_packets",
            "iaq as sum_iaq",
            "iaq as max_iaq",
            "date(window.start) as event_date",
        )
        updates, metrics = checkpoint_with_metrics(
            _merge_window_totals(updates), days=collect_partition_names("event_date")
        )
        affected_dates = metrics["days"]
        windows = checkpoint(
            _merge_window_totals(
                store.read(IAQ_WINDOWS, affected_dates).unionByName(updates)
            )
        )
        alerts = windows.selectExpr("*", "sum_iaq / n_packets as mean_iaq").filter(
            f"n_packets >= {min_packets} and round(mean_iaq, 6) > {threshold}"
        )
        store.commit(
            replace(IAQ_WINDOWS, windows, affected_dates),
            replace(IAQ_ALERTS, alerts, affected_dates),
            message_log.record(packets),
        )

    packets = _read_packet_stream(store, folder, run).select(
        "seq", "received_at", "node_name", "sensor_ts", "iaq"
    )
    return run.start(packets.filter("iaq is not null"), store, process_batch)


def _read_packet_stream(store: Store, folder: str, run: Run) -> DataFrame:
    packets = parse_valid_packets(MESSAGE_FILES.stream(store.spark, folder))
    return packets.withColumn("iaq", js.parse_bounded_number(js.get_field("IAQ")))


def _merge_window_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("node_name", "window_start", "event_date").agg(
        F.sum("n_packets").alias("n_packets"),
        F.sum("sum_iaq").alias("sum_iaq"),
        F.max("max_iaq").alias("max_iaq"),
    )
