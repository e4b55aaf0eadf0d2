"""Updates and deletes on stored telemetry. Only the affected date partitions are rewritten."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.concurrency import run_concurrently
from airledger.operators import clocks, integrity
from airledger.operators.integrity import ID_COLUMNS, READING_KEY
from airledger.plans.setup import reserve_ids
from airledger.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_lookup_table,
)
from airledger.store import (
    Change,
    Partitions,
    Store,
    collect_partition_names,
    list_partitions,
    replace,
)
from airledger.tables import (
    NODES,
    PACKETS,
    READINGS,
    REJECTED_STAGED_READINGS,
    SENSORS,
    VALID_STAGED_READINGS,
    Table,
)

KEYED_TABLES = {table.name: table for table in (NODES, SENSORS, PACKETS, READINGS)}


def validate_staged_readings(
    store: Store, staged_readings: DataFrame, packets: DataFrame, sensors: DataFrame
) -> None:
    """Split a staged batch into `valid_staged_readings` and `refused_staged_readings`."""
    checked_df = checkpoint(
        integrity.check_staged_readings(staged_readings, packets, sensors)
    )
    store.commit(
        replace(VALID_STAGED_READINGS, checked_df.filter("faults = ''")),
        _quarantine(store, checked_df),
    )


def upsert_readings(store: Store, staged_readings: DataFrame) -> DataFrame:
    """Upsert the latest valid staged reading per packet and sensor, and quarantine invalid rows.

    Returns the upserted rows with their `outcome`, 'inserted' or 'updated'.
    """
    checked_df, metrics = checkpoint_with_metrics(
        integrity.check_staged_readings(
            staged_readings, store.read(PACKETS), store.read(SENSORS)
        ),
        days=collect_partition_names("event_date", where=F.expr("faults = ''")),
    )
    latest_df = integrity.get_latest_corrections(checked_df.filter("faults = ''"))
    existing_df = store.read(READINGS, metrics["days"])
    unchanged_df = existing_df.join(
        checkpoint_lookup_table(latest_df.select(*READING_KEY)),
        READING_KEY,
        "left_anti",
    )
    merged_df = unchanged_df.unionByName(latest_df.drop("seq"))
    store.commit(
        replace(READINGS, merged_df, metrics["days"]), _quarantine(store, checked_df)
    )
    return integrity.with_match_flag(
        latest_df, existing_df, READING_KEY, "was_stored"
    ).selectExpr(
        *READING_KEY, "seq", "if(was_stored, 'updated', 'inserted') as outcome"
    )


def delete_nodes(store: Store, condition: str = "not active") -> None:
    """Delete nodes matching a SQL condition, cascading to their sensors, packets and readings."""
    nodes = store.read(NODES)
    nodes_to_delete = nodes.filter(condition)
    sensors = store.read(SENSORS).join(nodes_to_delete, "node_id", "left_semi")
    packets = store.read(PACKETS).join(nodes_to_delete, "node_id", "left_semi")
    remaining_nodes = nodes.filter(f"({condition}) is not true")
    store.commit(
        replace(NODES, remaining_nodes), *_plan_deletion(store, sensors, packets)
    )


def delete_sensors(store: Store, condition: str) -> None:
    """Delete sensors matching a SQL condition, cascading to their readings."""
    store.commit(*_plan_deletion(store, sensors=store.read(SENSORS).filter(condition)))


def delete_packets(store: Store, condition: str) -> None:
    """Delete packets matching a SQL condition, cascading to their readings."""
    store.commit(*_plan_deletion(store, packets=store.read(PACKETS).filter(condition)))


def purge_telemetry(store: Store, before: datetime) -> None:
    """Delete packets measured before a cutoff and all retired sensors, cascading to their readings.

    Fully expired partitions are dropped without being read. Rows are removed from the tables and their SQL
    views immediately. Unused files written by this run are deleted; `store.unused_folders` lists the rest.
    """
    cutoff_date = str(before.astimezone(UTC).date())
    expired_partitions = {day for day in store.partitions(PACKETS) if day < cutoff_date}
    sensors = store.read(SENSORS).filter("active is not true")
    packets = store.read(PACKETS, [cutoff_date]).filter(F.col("sensor_ts") < before)
    store.commit(
        *(
            replace(table, table.empty(store.spark), expired_partitions)
            for table in (PACKETS, READINGS)
        ),
        *_plan_deletion(
            store,
            sensors,
            packets,
            within=store.partitions(READINGS) - expired_partitions,
        ),
    )
    store.remove_own_unused()


def drop_resent_packets(store: Store) -> DataFrame:
    """Delete duplicate packets and their readings, keeping and returning the first copy of each packet."""
    packets = store.read(PACKETS)
    deduplicated_df = checkpoint(
        integrity.group_duplicate_packets(packets, store.read(READINGS))
    )
    duplicates_df = packets.join(deduplicated_df, "packet_id", "left_anti")
    store.commit(*_plan_deletion(store, packets=duplicates_df))
    return deduplicated_df


def repair_packet_clocks(
    store: Store, max_error: timedelta = clocks.MAX_CLOCK_ERROR
) -> DataFrame:
    """Correct timestamps from faulty clocks, moving packets and readings to the right date partitions.

    Idempotent, because corrections are computed from the node's reported timestamp, which is preserved.
    Returns each `packet_id` with its `repair`.
    """
    repairs = clocks.with_clock_repairs(store.read(PACKETS), max_error)
    corrected_df = repairs.filter("true_ts != sensor_ts").withColumns(
        {
            "sensor_ts": F.col("true_ts"),
            "original_ts": F.nullif(clocks.reported_timestamp(), "true_ts"),
            "old_date": F.col("event_date"),
            "event_date": F.to_date("true_ts"),
        }
    )
    date_changed = F.expr("old_date != event_date")
    corrected_df, metrics = checkpoint_with_metrics(
        corrected_df,
        days=collect_partition_names("old_date"),
        days_left=collect_partition_names("old_date", where=date_changed),
    )
    if metrics["days"]:
        new_dates = checkpoint_lookup_table(
            corrected_df.selectExpr("packet_id", "event_date as new_date")
        )
        packets = store.read(PACKETS, metrics["days"]).join(
            new_dates, "packet_id", "left_anti"
        )
        readings = store.read(READINGS, metrics["days_left"]).join(
            new_dates, "packet_id", "left"
        )
        readings = readings.withColumn(
            "event_date", F.coalesce("new_date", "event_date")
        )
        store.commit(
            replace(
                PACKETS,
                packets.unionByName(PACKETS.conform(corrected_df)),
                metrics["days"],
            ),
            replace(READINGS, readings, metrics["days_left"]),
        )
    return repairs.select("packet_id", "repair")


def renumber_ids(store: Store) -> DataFrame:
    """Assign consecutive IDs starting at 1 to nodes, sensors and packets, preserving their ID order.

    Returns the old and new IDs of every row.
    """
    tasks = [
        partial(integrity.gapless_ids, store.read(KEYED_TABLES[table_name]), id_column)
        for table_name, id_column in ID_COLUMNS.items()
    ]
    return _rekey(
        store, dict(zip(ID_COLUMNS.values(), run_concurrently(store.spark, *tasks)))
    )


def change_ids(store: Store, table: Table, id_updates: DataFrame) -> None:
    """Remap selected node, sensor or packet IDs; `id_updates` has `<id column>` and `new_<id column>`."""
    id_column = ID_COLUMNS[table.name]
    id_mapping = checkpoint(
        store.read(table)
        .join(id_updates, id_column, "left")
        .select(
            id_column,
            F.coalesce(f"new_{id_column}", id_column).alias(f"new_{id_column}"),
        )
    )
    for column in id_mapping.columns:
        if duplicate := id_mapping.groupBy(column).count().filter("count > 1").first():
            raise ValueError(f"{column} {duplicate[column]} would occur more than once")
    _rekey(store, {id_column: id_mapping})


def _rekey(store: Store, id_mappings: dict[str, DataFrame]) -> DataFrame:
    """Update primary and foreign keys using old-to-new ID mappings that cover every parent row.

    Orphaned foreign keys are set to null so that they cannot match an unrelated row.
    """
    mapped_dfs = {
        name: integrity.with_new_ids(store.read(table), id_mappings)
        for name, table in KEYED_TABLES.items()
        if id_mappings.keys() & table.columns.keys()
    }

    def apply_new_ids(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                column: F.col(f"new_{column}")
                for column in id_mappings
                if column in df.columns
            }
        )

    store.commit(
        *(
            replace(KEYED_TABLES[name], apply_new_ids(df))
            for name, df in mapped_dfs.items()
        ),
        reserve_ids(
            store, integrity.get_max_ids(*map(apply_new_ids, id_mappings.values()))
        ),
    )
    return integrity.union_tables(
        mapped_dfs,
        "table_name",
        *id_mappings,
        *(f"new_{column}" for column in id_mappings),
    )


def _plan_deletion(
    store: Store,
    sensors: DataFrame | None = None,
    packets: DataFrame | None = None,
    within: Partitions = None,
) -> list[Change]:
    """Build cascading deletes for sensors and packets; `within` limits the scan for the sensors' readings."""
    changes = []
    affected_partitions = set()
    deleted_key_dfs = []
    if sensors is not None:
        sensors = checkpoint_lookup_table(sensors.select("sensor_id"))
        deleted_key_dfs.append(sensors)
        changes.append(
            replace(
                SENSORS, store.read(SENSORS).join(sensors, "sensor_id", "left_anti")
            )
        )
        sensor_readings = store.read(READINGS, within).join(
            sensors, "sensor_id", "left_semi"
        )
        affected_partitions.update(list_partitions(sensor_readings, READINGS))
    if packets is not None:
        packets, metrics = checkpoint_with_metrics(
            packets.select("packet_id", "event_date"),
            days=collect_partition_names("event_date"),
        )
        packets = checkpoint_lookup_table(packets.select("packet_id"))
        deleted_key_dfs.append(packets)
        remaining_packets = store.read(PACKETS, metrics["days"]).join(
            packets, "packet_id", "left_anti"
        )
        changes.append(replace(PACKETS, remaining_packets, metrics["days"]))
        affected_partitions.update(metrics["days"])
    readings = store.read(READINGS, affected_partitions)
    for keys_df in deleted_key_dfs:
        readings = readings.join(keys_df, keys_df.columns, "left_anti")
    return [*changes, replace(READINGS, readings, affected_partitions)]


def _quarantine(store: Store, checked_df: DataFrame) -> Change:
    """Build the change that quarantines a batch's invalid rows, replacing earlier results for its seqs."""
    retained_df = store.read(REJECTED_STAGED_READINGS).join(
        checked_df, "seq", "left_anti"
    )
    rejected_df = REJECTED_STAGED_READINGS.conform(checked_df.filter("faults != ''"))
    return replace(REJECTED_STAGED_READINGS, retained_df.unionByName(rejected_df))
