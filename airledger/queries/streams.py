"""Queries that replay exported input through the streaming jobs, restarting them between batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.pollutants import MEASUREMENT_KEY
from airledger.operators.registry import list_sensors
from airledger.queries.ingestion import STORED_SENSOR_ID
from airledger.queries.rehearsal import JobSandbox
from airledger.streaming import loaders, monitors, no2_matches
from airledger.tables import HOURLY, MEASUREMENTS, NODES, PACKETS, READINGS, SENSORS


def stream_telemetry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the message stream and summarize the stored readings per sensor."""
    sandbox = JobSandbox(spark, sf_dir, "nodes", "sensors")
    store = sandbox.replay(loaders.stream_telemetry, "node_messages")
    reading_stats = (
        store.read(READINGS)
        .join(store.read(PACKETS), "packet_id")
        .groupBy("sensor_id")
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("min(seq) as first_seq"),
            F.expr("max(seq) as last_seq"),
            F.expr("max(sensor_ts) as last_sensor_ts"),
            F.expr("avg(r2) as mean_r2"),
        )
    )
    sensors = list_sensors(store.read(NODES), store.read(SENSORS)).selectExpr(
        "sensor_id",
        STORED_SENSOR_ID,
        "opened_seq",
        "node_name",
        "name",
        "description",
        "active",
    )
    return (
        sensors.join(reading_stats, "sensor_id", "left")
        .fillna({"n_readings": 0})
        .drop("sensor_id")
    )


def stream_refresh_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the hourly report of stored telemetry as messages arrive."""
    sandbox = JobSandbox(spark, sf_dir, "nodes", "sensors", "packets", "readings")
    store = sandbox.replay(loaders.stream_refresh_hourly, "node_messages")
    return store.read(HOURLY).drop("event_date")


def stream_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the stream of poll responses and return the inserted measurements."""
    sandbox = JobSandbox(spark, sf_dir, "measurements", landing=_get_poll_filters())
    catalog = sandbox.export.tables("datastreams")
    store = sandbox.replay(loaders.stream_observations, "observation_pages", **catalog)
    return (
        store.read(MEASUREMENTS)
        .filter("seq is not null")
        .select(*MEASUREMENT_KEY, "value", "seq")
    )


def stream_node_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a live table of each node's traffic and latest ambient values."""
    store = JobSandbox(spark, sf_dir).replay(
        monitors.stream_node_status, "node_messages"
    )
    return store.read(monitors.NODE_STATUS).drop("seq")


def stream_drop_resent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate telemetry samples by dropping resent and replayed packets."""
    store = JobSandbox(spark, sf_dir).replay(
        monitors.stream_drop_resent, "node_messages"
    )
    return store.read(monitors.SAMPLES).drop("epoch_millis", "event_date")


def stream_sender_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the message stream into connection sessions per device."""
    store = JobSandbox(spark, sf_dir).replay(
        monitors.stream_sender_sessions, "node_messages"
    )
    return store.read(monitors.SENDER_SESSIONS).drop("end_date")


def stream_iaq_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit alerts when a node's average air-quality index exceeds 150 over a 15-minute window."""
    store = JobSandbox(spark, sf_dir).replay(
        monitors.stream_iaq_alerts, "node_messages"
    )
    return store.read(monitors.IAQ_ALERTS).drop("event_date")


def stream_packets_with_no2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join live packets from nodes co-located with stations to the polled NO2 value for their hour."""
    sandbox = JobSandbox(spark, sf_dir, landing=_get_poll_filters())
    catalogs = sandbox.export.tables("nodes", "stations", "datastreams")
    store = sandbox.replay(
        no2_matches.stream_packets_with_no2,
        "node_messages",
        "observation_pages",
        **catalogs
    )
    return store.read(no2_matches.PACKETS_WITH_NO2).drop("event_date")


def _get_poll_filters() -> dict[str, Column]:
    return {"observation_pages": F.col("job") == "poll"}
