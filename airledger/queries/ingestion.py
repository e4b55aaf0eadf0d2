"""Queries for ingesting node messages into the registry, packets and readings tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import reports, traffic
from airledger.operators.messages import REGISTRY_KINDS
from airledger.operators.registry import list_nodes, list_sensors
from airledger.plans import ingest
from airledger.queries.rehearsal import JobSandbox
from airledger.scratch import broadcast_if_small, checkpoint_lookup_table
from airledger.sources.export import Export
from airledger.store import Store
from airledger.tables import (
    HOURLY,
    NODES,
    PACKETS,
    READINGS,
    REJECTED_MESSAGES,
    SENSORS,
)

# Generated IDs are arbitrary, so results identify a new sensor by the message that created it instead.
STORED_SENSOR_ID = "if(opened_seq is null, sensor_id, null) as stored_sensor_id"


def ingest_packets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all messages, and list each stored packet header with its reading count."""
    return _read_stored_packets(_run_ingestion(spark, sf_dir)).selectExpr(
        "seq",
        "node_name",
        "insert_ts",
        "sensor_ts",
        "p",
        "t",
        "rh",
        "attrs",
        "array_join(sort_array(json_object_keys(attrs)), ',') as attr_keys",
        "n_readings",
    )


def ingest_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all messages, and list each stored reading with the sensor it was attributed to."""
    store = _run_ingestion(spark, sf_dir)
    packets = store.read(PACKETS).join(
        broadcast_if_small(store.read(NODES).select("node_id", "node_name")), "node_id"
    )
    sensors = broadcast_if_small(
        store.read(SENSORS).select("sensor_id", "name", "opened_seq")
    )
    # Readings far outnumber packets, so use a shuffle hash join to avoid sorting them.
    return (
        store.read(READINGS)
        .join(
            packets.select("packet_id", "node_name", "seq", "sensor_ts").hint(
                "shuffle_hash"
            ),
            "packet_id",
        )
        .join(sensors, "sensor_id")
        .selectExpr(
            "seq",
            "node_name",
            "name as sensor_name",
            STORED_SENSOR_ID,
            "opened_seq",
            "sensor_ts",
            "r1",
            "r2",
            "volt",
        )
    )


def register_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply registration messages, and list all existing and new nodes."""
    store = _run_ingestion(spark, sf_dir, kinds=["register"])
    return list_nodes(store.read(NODES), store.read(SENSORS)).selectExpr(
        "if(created_seq is null, node_id, null) as stored_node_id",
        "* except (node_id, created_seq)",
    )


def replace_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply registration and replacement messages, and list the history of every sensor slot."""
    store = _run_ingestion(spark, sf_dir, kinds=REGISTRY_KINDS)
    return list_sensors(store.read(NODES), store.read(SENSORS)).selectExpr(
        STORED_SENSOR_ID,
        "opened_seq",
        "node_name",
        "name",
        "description",
        "active",
        "retired_seq",
        "attrs",
        "active_since",
    )


def quarantine_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every message rejected by ingestion, with its rejection reason and original body."""
    sandbox = JobSandbox(spark, sf_dir)
    ingest.audit_messages(
        sandbox.store, **sandbox.export.tables("node_messages", "nodes", "sensors")
    )
    return sandbox.store.read(REJECTED_MESSAGES).drop("received_date")


def recover_early_packets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all messages, then recover and list the packets sent before their node was registered."""
    store = _run_ingestion(spark, sf_dir)
    rejected_df = store.read(REJECTED_MESSAGES)
    ingest.recover_early_packets(store)
    recovered_df = _read_stored_packets(
        store, broadcast_if_small(rejected_df.select("seq"))
    )
    return recovered_df.select(
        "seq", "node_name", "created_seq", "sensor_ts", "n_readings"
    )


def ingest_to_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the hourly report from raw messages in a single run."""
    sandbox = JobSandbox(spark, sf_dir, "node_messages")
    registry = sandbox.export.tables("nodes", "sensors")
    ingest.ingest_to_hourly(sandbox.store, sandbox.folder("node_messages"), **registry)
    return reports.sort_by_time(sandbox.store.read(HOURLY))


def message_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the keys and value types in the messages."""
    return traffic.message_key_profile(Export(spark, sf_dir)["node_messages"])


def unregistered_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find channels in node messages that have no registered sensor."""
    tables = Export(spark, sf_dir).tables("node_messages", "nodes", "sensors")
    return traffic.unregistered_channels(**tables)


def late_readings_across_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find replacement sensors with attributed readings that predate their installation."""
    tables = Export(spark, sf_dir).tables("node_messages", "nodes", "sensors")
    return traffic.late_readings_across_swaps(**tables)


def node_location_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct each node's location history, with the packet count for each location."""
    return traffic.build_node_location_history(
        **Export(spark, sf_dir).tables("node_messages", "nodes")
    )


def approx_reporting_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct node and sample counts per hour, per day and overall."""
    return traffic.approx_reporting_nodes(Export(spark, sf_dir)["node_messages"])


def approx_heavy_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the devices that send at least 1% of all messages."""
    return traffic.approx_heavy_senders(Export(spark, sf_dir)["node_messages"])


def _run_ingestion(
    spark: SparkSession, sf_dir: str, kinds: Collection[str] | None = None
) -> Store:
    landing_filters = {"node_messages": F.col("kind").isin(*kinds)} if kinds else {}
    sandbox = JobSandbox(
        spark, sf_dir, "node_messages", "nodes", "sensors", landing=landing_filters
    )
    ingest.ingest_folder(sandbox.store, sandbox.folder("node_messages"))
    return sandbox.store


def _read_stored_packets(store: Store, seqs_df: DataFrame | None = None) -> DataFrame:
    """Read packets with their node details and reading counts, optionally filtered to `seqs_df`."""
    packets = store.read(PACKETS)
    readings = store.read(READINGS)
    if seqs_df is not None:
        packets = packets.join(seqs_df, "seq", "left_semi")
        readings = readings.join(
            checkpoint_lookup_table(packets.select("packet_id")),
            "packet_id",
            "left_semi",
        )
    reading_counts = readings.groupBy("packet_id").agg(F.count("*").alias("n_readings"))
    return (
        packets.join(reading_counts, "packet_id", "left")
        .fillna({"n_readings": 0})
        .join(
            store.read(NODES).select("node_id", "node_name", "created_seq"), "node_id"
        )
    )
