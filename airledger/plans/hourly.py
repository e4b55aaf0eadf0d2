"""Incremental maintenance of the stored hourly report.

The report groups by labels, which a registration can change retroactively. The store also keeps the
underlying totals by id, so new packets can be added and labels updated without rescanning old readings.
Both tables are partitioned by day and node name bucket, and an update reads and rewrites only the
partitions that contain rows for the affected nodes.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators import reports
from airledger.plans.ingest import compute_packet_totals, plan_ingestion
from airledger.scratch import Spool, checkpoint, checkpoint_lookup_table
from airledger.store import Change, MetadataEntry, Store, replace
from airledger.tables import (
    HOURLY,
    HOURLY_LABELS,
    HOURLY_TOTALS,
    NODES,
    PACKETS,
    READINGS,
    REPORT_LABELS,
    SENSORS,
)

# Metadata key for the store version that the report reflects.
REPORTED_VERSION = "reported_version"


def refresh_hourly(store: Store) -> None:
    """Build the `hourly` table, or update it for the days and labels changed since the last refresh."""
    last_version = store.note(REPORTED_VERSION, 0)
    days = store.changed_partitions(PACKETS, last_version) | store.changed_partitions(
        READINGS, last_version
    )
    registry_changed = last_version and any(
        store.changed_partitions(table, last_version) for table in (NODES, SENSORS)
    )
    if days or registry_changed:
        labels = store.read(SENSORS), store.read(NODES)
        totals = reports.aggregate_stored_readings(
            store.read(READINGS, days), store.read(PACKETS, days)
        )
        totals = reports.add_report_labels(totals, *labels)
        with Spool(store.spark) as spool:
            store.commit(
                *_plan_report_changes(
                    store, spool, totals, labels if registry_changed else None, days
                )
            )


def ingest_and_report(store: Store, messages: DataFrame) -> None:
    """Ingest a batch and update the report in the same commit. The report must already be up to date."""
    with Spool(store.spark) as spool:
        plan = plan_ingestion(store, spool, messages)
        labels = (
            (plan.registry.sensors, plan.registry.nodes)
            if plan.changes_registry
            else None
        )
        new_totals = compute_packet_totals(plan.screened, plan.registry)
        plan.commit(store, *_plan_report_changes(store, spool, new_totals, labels))


def _plan_report_changes(
    store: Store,
    spool: Spool,
    new_totals: DataFrame,
    labels: tuple[DataFrame, DataFrame] | None,
    overwrite_days: Collection[str] = (),
) -> list[Change | MetadataEntry]:
    """Plan a merge of `new_totals` into the stored totals, replacing those on `overwrite_days`.

    `labels` holds the sensors and nodes whose labels may differ from those in the report.
    """
    new_totals, metrics = spool.add(
        new_totals.withColumn("event_date", F.to_date("ts")),
        partitions=F.collect_set(store.partition_name(HOURLY)),
    )
    outdated_pairs = _find_outdated_pairs(store, *labels) if labels else None
    stale_partitions = (
        _find_stale_partitions(store, outdated_pairs) if labels else set()
    )
    affected_partitions = {*metrics["partitions"], *stale_partitions}
    buckets = {name.split("/")[1] for name in affected_partitions}
    totals = store.read(
        HOURLY_TOTALS,
        {
            name
            for name in affected_partitions
            if name.split("/")[0] not in overwrite_days
        },
    )
    pairs = store.read(HOURLY_LABELS, buckets)
    n_rows = totals.count() + metrics["n_rows"]
    if stale_partitions:
        labels = _get_changed_labels(outdated_pairs)
        totals = reports.update_report_labels(totals, *labels)
        pairs = reports.update_report_labels(pairs, *labels)
    totals = HOURLY_TOTALS.conform(totals).unionByName(new_totals)
    partition_col = store.partition_name(HOURLY)
    totals, _ = spool.add(reports.merge_totals(totals, n_rows, partition_col))
    pairs = (
        HOURLY_LABELS.conform(pairs).union(HOURLY_LABELS.conform(new_totals)).distinct()
    )
    return [
        replace(
            HOURLY_TOTALS, totals, {*affected_partitions, *overwrite_days}, in_bulk=True
        ),
        replace(
            HOURLY,
            reports.compute_means_from_merged_totals(totals, partition_col),
            {*affected_partitions, *overwrite_days},
            in_bulk=True,
        ),
        replace(HOURLY_LABELS, pairs, buckets),
        MetadataEntry(REPORTED_VERSION, store.version + 1),
    ]


def _find_outdated_pairs(
    store: Store, sensors: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Find the report's (node, sensor) pairs whose labels changed. `before` holds the previous labels."""
    pairs = reports.update_report_labels(store.read(HOURLY_LABELS), sensors, nodes)
    return checkpoint(pairs.filter(F.struct(*REPORT_LABELS) != F.col("before")))


def _get_changed_labels(outdated_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return only the sensors and nodes whose own labels changed, to keep the lookup tables small."""

    def build_lookup(entity: str, name_col: str) -> DataFrame:
        labels = [f"{entity}_name", f"{entity}_description"]
        changed = outdated_pairs.filter(
            " or ".join(f"{label} is distinct from before.{label}" for label in labels)
        )
        changed = changed.select(f"{entity}_id", *labels).toDF(
            f"{entity}_id", name_col, "description"
        )
        return checkpoint_lookup_table(changed.distinct())

    return build_lookup("sensor", "name"), build_lookup("node", "node_name")


def _find_stale_partitions(store: Store, outdated_pairs: DataFrame) -> set[str]:
    """Find the report partitions that contain rows with outdated labels, or will receive those rows."""
    changed_pairs = checkpoint_lookup_table(
        outdated_pairs.selectExpr(
            "struct(node_id, sensor_id) as pair",
            "explode(array(before.node_name, node_name)) as node_name",
        )
    )
    buckets = changed_pairs.agg(
        F.collect_set(store.partition_name(HOURLY_LABELS))
    ).first()[0]
    if not buckets:
        return set()
    pair_dates = store.read(HOURLY_TOTALS, buckets).selectExpr(
        "struct(node_id, sensor_id) as pair", "event_date"
    )
    return set(
        pair_dates.join(changed_pairs, "pair")
        .agg(F.collect_set(store.partition_name(HOURLY)))
        .first()[0]
    )
