"""Store setup, key integrity audits, and maintenance queries that update and delete rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import clocks, integrity
from airledger.plans import maintenance, setup
from airledger.queries.rehearsal import JobSandbox
from airledger.sources.export import Export
from airledger.store import Store
from airledger.tables import (
    CORE_TABLES,
    PACKETS,
    READINGS,
    REJECTED_STAGED_READINGS,
    VALID_STAGED_READINGS,
)

TELEMETRY_TABLES = ("nodes", "sensors", "packets", "readings")


def init_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a store, import the export with constraints enforced, and count rows by outcome."""
    sandbox = JobSandbox(spark, sf_dir)
    source_tables = {
        table.name: sandbox.export.as_written(table.name) for table in CORE_TABLES
    }
    setup.create_tables(sandbox.store)
    setup.import_tables(sandbox.store, source_tables)
    setup.create_tables(sandbox.store)
    return setup.count_imported_rows(sandbox.store, source_tables)


def audit_imported_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exported rows that violate each not-null, range, unique and JSON constraint."""
    sandbox = JobSandbox(spark, sf_dir)
    return setup.audit_export(sandbox.store, sandbox.export)


def repair_packet_clocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct clocks that were unset, years off or ahead; list each packet's old and new timestamps."""
    store = JobSandbox(spark, sf_dir, "packets", "readings").store
    repairs = maintenance.repair_packet_clocks(store)
    packets = store.read(PACKETS).withColumn("original_ts", clocks.reported_timestamp())
    return packets.select("packet_id", "node_id", "original_ts", "sensor_ts").join(
        repairs, "packet_id"
    )


def upsert_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged readings and list every stored reading with its merge outcome."""
    sandbox = JobSandbox(spark, sf_dir, "sensors", "packets", "readings")
    outcomes = maintenance.upsert_readings(
        sandbox.store, sandbox.export["staged_readings"]
    )
    readings = sandbox.store.read(READINGS).drop("event_date")
    return readings.join(outcomes, integrity.READING_KEY, "left").fillna(
        {"outcome": "kept"}
    )


def validate_staged_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the staged readings into valid and rejected rows, listing each row's rule violations."""
    sandbox = JobSandbox(spark, sf_dir)
    tables = sandbox.export.tables("staged_readings", "packets", "sensors")
    maintenance.validate_staged_readings(sandbox.store, **tables)
    valid_readings = sandbox.store.read(VALID_STAGED_READINGS).selectExpr(
        "*", "'' as faults"
    )
    return valid_readings.unionByName(
        sandbox.store.read(REJECTED_STAGED_READINGS)
    ).selectExpr("seq", "packet_id", "sensor_id", "faults = '' as is_valid", "faults")


def cascade_delete_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete decommissioned nodes, cascading to dependent rows, and list the remaining rows."""
    store = JobSandbox(spark, sf_dir, *TELEMETRY_TABLES).store
    maintenance.delete_nodes(store)
    return _list_row_ids(store, "node_id", "sensor_id", "packet_id")


def purge_old_telemetry(
    spark: SparkSession,
    sf_dir: str,
    before: datetime = datetime(2024, 3, 27, tzinfo=UTC),
) -> DataFrame:
    """Delete old packets and retired sensors with their readings, and list the remaining rows."""
    store = JobSandbox(spark, sf_dir, "sensors", "packets", "readings").store
    maintenance.purge_telemetry(store, before)
    return _list_row_ids(store, "sensor_id", "packet_id")


def cascade_rekey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive IDs to nodes, sensors and packets, and list every row's old and new IDs."""
    return maintenance.renumber_ids(JobSandbox(spark, sf_dir, *TELEMETRY_TABLES).store)


def drop_resent_packets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate packets that a node sent more than once, and list the remaining packets."""
    return maintenance.drop_resent_packets(
        JobSandbox(spark, sf_dir, "packets", "readings").store
    )


def find_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every row whose parent row is missing."""
    return integrity.find_orphans(**Export(spark, sf_dir).tables(*TELEMETRY_TABLES))


def find_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the keys that would violate a unique constraint."""
    tables = Export(spark, sf_dir).tables(
        "sensors", "readings", "staged_readings", "measurements"
    )
    return integrity.find_duplicate_keys(**tables)


def _list_row_ids(store: Store, *ids: str) -> DataFrame:
    tables = {name: store.read(table) for name, table in store.tables.items()}
    return integrity.union_tables(tables, "table_name", *ids)
