"""Ingest node messages into the registry, packets, readings and quarantine tables in a single commit."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.concurrency import repartition_by_row_count
from airledger.operators import reports, telemetry
from airledger.operators.messages import (
    IS_REQUEST,
    REGISTRY_KINDS,
    parse_requests,
    extract_registry_inputs,
)
from airledger.operators.registry import Registry
from airledger.operators.spans import LOWEST
from airledger.plans.message_log import ProcessedMessageLog
from airledger.plans.setup import resize_buckets, reserve_ids, get_highest_ids
from airledger.scratch import (
    Spool,
    broadcast_if_small,
    checkpoint,
    checkpoint_lookup_table,
    observe_metrics,
)
from airledger.sources.envelopes import MESSAGE_FILES
from airledger.store import (
    Change,
    MetadataEntry,
    Store,
    append,
    can_write_in_bulk,
    collect_partition_names,
    list_partitions,
    replace,
)
from airledger.tables import (
    HOURLY,
    NODES,
    PACKETS,
    READINGS,
    REJECTED_MESSAGES,
    SENSORS,
    Table,
)

# Metadata key for the seq of the last processed registry message.
REGISTRY_WATERMARK_SEQ = "registry_settled_seq"


@dataclass(frozen=True)
class IngestionPlan:
    """The uncommitted store changes for a batch of messages.

    `screened` holds the batch's validated packets, both accepted and rejected. `registry` contains at
    least the nodes that the batch references.
    """

    changes: list[Change | MetadataEntry]
    registry: Registry
    screened: DataFrame
    changes_registry: bool = False

    def commit(self, store: Store, *extra_changes: Change | MetadataEntry) -> None:
        """Commit the planned changes and any `extra_changes` atomically."""
        store.commit(*self.changes, *extra_changes)
        if self.changes_registry:
            resize_buckets(store)


def ingest_folder(
    store: Store, folder: str, kinds: Collection[str] | None = None
) -> None:
    """Ingest the JSON Lines files in a folder, optionally filtered to the given message `kinds`.

    The job is idempotent: messages that were already processed are skipped. Packets can be deferred to
    a later run, but registry messages cannot, since all later messages depend on them.
    """
    if kinds is not None and not set(REGISTRY_KINDS) <= set(kinds):
        raise ValueError(f"the kinds must include {' and '.join(REGISTRY_KINDS)}")
    messages = MESSAGE_FILES.read(store.spark, folder)
    ingest(
        store,
        messages if kinds is None else messages.filter(F.col("kind").isin(*kinds)),
    )


def ingest(store: Store, messages: DataFrame) -> None:
    """Ingest a batch of messages, deduplicated by seq. Each is either stored in full or quarantined."""
    with Spool(store.spark) as spool:
        plan_ingestion(store, spool, messages).commit(store)


def plan_ingestion(store: Store, spool: Spool, messages: DataFrame) -> IngestionPlan:
    """Plan a batch in two passes: one for its few registry messages, one for the packets.

    Each sensor records the seq range in which it was active. Packets can therefore be validated in
    parallel after the registry is updated, with the same result as processing messages sequentially.
    """
    message_log = ProcessedMessageLog(store, "ingest")
    watermark_seq = store.note(REGISTRY_WATERMARK_SEQ, LOWEST)
    observed_messages, observation = observe_metrics(
        messages,
        last_request=F.expr(
            f"max(if({IS_REQUEST} and seq > {watermark_seq}L, seq, null))"
        ),
        has_damage=F.expr("bool_or(seq is null)"),
        **message_log.extent(),
    )
    requests, registry = load_requests_and_registry(store, observed_messages)
    metrics, changes = observation.get, []
    if changes_registry := metrics["last_request"] is not None:
        registry = registry.after(requests.filter(f"seq > {watermark_seq}L"))
        changes += [
            *_plan_registry_changes(store, registry, requests),
            MetadataEntry(REGISTRY_WATERMARK_SEQ, metrics["last_request"]),
        ]
    if metrics["has_damage"]:
        changes.append(_quarantine_malformed_envelopes(store, messages))

    packet_plan = _plan_packets(
        store, spool, message_log.unseen(messages, metrics), registry
    )
    requests = message_log.unseen(requests, metrics)
    validated_dfs = packet_plan.screened, telemetry.validate_requests(
        requests, registry, watermark_seq
    )
    changes += [
        *packet_plan.changes,
        append(REJECTED_MESSAGES, telemetry.get_rejected_messages(*validated_dfs)),
        message_log.record(packet_plan.screened, requests),
    ]
    return IngestionPlan(changes, registry, packet_plan.screened, changes_registry)


def load_requests_and_registry(
    store: Store, messages: DataFrame
) -> tuple[DataFrame, Registry]:
    """Scan messages once and return their parsed requests and the registry subset that they reference.

    A single-bucket registry is too small to be worth filtering, so it is read in full.
    """
    nodes = store.read(NODES)
    highest_ids = get_highest_ids(store)
    if store.n_buckets == 1:
        sensors = store.read(SENSORS)
    else:
        registry_inputs = checkpoint(extract_registry_inputs(messages))
        messages = registry_inputs.select("request.*")
        node_names = checkpoint_lookup_table(
            registry_inputs.select("node_name").distinct()
        )
        nodes = checkpoint(nodes.join(node_names, "node_name", "left_semi"))
        node_ids, buckets = _get_ids_and_buckets(store, nodes)
        sensors = checkpoint(
            store.read(SENSORS, buckets).join(node_ids, "node_id", "left_semi")
        )
    registry = Registry(
        nodes, sensors, highest_ids["node_id"], highest_ids["sensor_id"]
    )
    return checkpoint(parse_requests(messages)), registry


def recover_early_packets(store: Store) -> None:
    """Reprocess packets quarantined only because they arrived before their node's first registration.

    Recovered packets are attributed to the sensors in that registration and removed from quarantine.
    """
    early_messages = (
        store.read(REJECTED_MESSAGES).filter("reason = 'unknown_node'").drop("reason")
    )
    _, registry = load_requests_and_registry(store, early_messages)
    with Spool(store.spark) as spool:
        plan = _plan_packets(store, spool, early_messages, registry.backdated())
        recovered = plan.screened.filter("reason is null")
        days = list_partitions(recovered, REJECTED_MESSAGES)
        still_rejected = store.read(REJECTED_MESSAGES, days).join(
            recovered, "seq", "left_anti"
        )
        store.commit(*plan.changes, replace(REJECTED_MESSAGES, still_rejected, days))


def compute_packet_totals(
    validated_packets: DataFrame, registry: Registry
) -> DataFrame:
    """Compute labelled hourly totals for accepted packets. Readings inherit packet values without a join."""
    packets = reports.with_ambient(telemetry.get_accepted_packets(validated_packets))
    reading_dfs = telemetry.extract_salted_readings(packets, registry.fittings)
    totals = reduce(
        DataFrame.union,
        (
            reports.compute_hourly_totals(df, "lane", "name", "description")
            for df in reading_dfs
        ),
    )
    totals = totals.withColumnsRenamed(
        {"name": "sensor_name", "description": "sensor_description"}
    )
    nodes = registry.nodes.selectExpr(
        "node_id", "node_name", "description as node_description"
    )
    return totals.drop("lane").join(broadcast_if_small(nodes), "node_id", "left")


def ingest_to_hourly(
    report_store: Store, folder: str, nodes: DataFrame, sensors: DataFrame
) -> None:
    """Build the hourly report directly from a message folder, without storing packets or readings.

    `nodes` and `sensors` are the registry snapshot from before the messages. Overwrites the `hourly`
    and `refused_messages` tables in `report_store`.
    """
    messages = MESSAGE_FILES.read(report_store.spark, folder)
    observed_messages, observation = observe_metrics(
        messages, has_damage=F.expr("bool_or(seq is null)")
    )
    requests = checkpoint(parse_requests(observed_messages))
    registry = Registry.from_export(nodes, sensors).after(requests)
    non_packet_dfs = [telemetry.validate_requests(requests, registry)]
    if observation.get["has_damage"]:
        non_packet_dfs.append(telemetry.get_malformed_envelopes(messages))
    with Spool(report_store.spark) as spool:
        days = collect_partition_names("sensor_ts", where=F.isnull("reason"))
        packets, metrics = telemetry.spool_packets(spool, messages, registry, days=days)
        # A node's sensors have the same ambient sums, which compress well in the same shuffle partition.
        totals = compute_packet_totals(packets, registry)
        means = reports.compute_hourly_means(
            repartition_by_row_count(totals, metrics["n_rows"], "node_name", "ts")
        )
        report_store.commit(
            replace(
                HOURLY,
                means,
                in_bulk=report_store.n_buckets == 1
                and can_write_in_bulk(metrics["days"]),
            ),
            replace(
                REJECTED_MESSAGES,
                telemetry.get_rejected_messages(packets, *non_packet_dfs),
            ),
        )


def audit_messages(
    report_store: Store, node_messages: DataFrame, nodes: DataFrame, sensors: DataFrame
) -> None:
    """Write the messages that ingestion would reject to `refused_messages`, without ingesting anything."""
    requests = checkpoint(parse_requests(node_messages))
    registry = Registry.from_export(nodes, sensors).after(requests)
    rejected = telemetry.get_rejected_messages(
        telemetry.validate_packets(node_messages, registry),
        telemetry.validate_requests(requests, registry),
    )
    report_store.commit(replace(REJECTED_MESSAGES, rejected))


def _get_ids_and_buckets(store: Store, nodes: DataFrame) -> tuple[DataFrame, list[str]]:
    node_ids = checkpoint_lookup_table(nodes.select("node_id"))
    return node_ids, node_ids.agg(F.collect_set(store.partition_name(NODES))).first()[0]


def _plan_registry_changes(
    store: Store, registry: Registry, requests: DataFrame
) -> list[Change]:
    """Plan an upsert of the nodes in `requests` and their sensors, rewriting only the affected buckets."""
    tables = (NODES, registry.nodes), (SENSORS, registry.sensors)
    if store.n_buckets == 1:
        return [replace(table, df) for table, df in tables]
    node_ids, buckets = _get_ids_and_buckets(
        store, registry.nodes.join(requests, "node_name", "left_semi")
    )

    def merge_with_stored(table: Table, df: DataFrame) -> DataFrame:
        unchanged = store.read(table, buckets).join(node_ids, "node_id", "left_anti")
        return unchanged.unionByName(df.join(node_ids, "node_id", "left_semi"))

    return [
        replace(table, merge_with_stored(table, df), buckets) for table, df in tables
    ]


def _plan_packets(
    store: Store, spool: Spool, messages: DataFrame, registry: Registry
) -> IngestionPlan:
    """Validate the packets in `messages` and plan an append of the accepted ones with newly reserved ids."""
    validated_packets, metrics = telemetry.spool_packets(
        spool,
        messages,
        registry,
        first_seq=F.min("seq"),
        last_seq=F.max("seq"),
        days=collect_partition_names("sensor_ts", where=F.isnull("reason")),
    )
    changes, highest_ids = [], get_highest_ids(store)
    highest_ids.update(
        node_id=registry.highest_node_id, sensor_id=registry.highest_sensor_id
    )
    if metrics["days"]:
        id_offset = highest_ids["packet_id"] + 1 - metrics["first_seq"]
        highest_ids["packet_id"] = metrics["last_seq"] + id_offset
        packets = telemetry.get_accepted_packets(validated_packets, id_offset)
        readings = telemetry.extract_readings(packets, registry.fittings)
        in_bulk = can_write_in_bulk(metrics["days"])
        changes += [
            append(PACKETS, PACKETS.padded(packets), in_bulk),
            append(READINGS, readings, in_bulk),
        ]
    return IngestionPlan(
        [*changes, reserve_ids(store, highest_ids)], registry, validated_packets
    )


def _quarantine_malformed_envelopes(store: Store, messages: DataFrame) -> Change:
    """Plan an append of new malformed lines. They have no seq, so reruns deduplicate them by content."""
    malformed = telemetry.get_rejected_messages(
        telemetry.get_malformed_envelopes(messages)
    )
    existing = store.read(REJECTED_MESSAGES).filter("seq is null")
    return append(REJECTED_MESSAGES, malformed.subtract(existing))
