"""Store initialization and initial load from an export."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.concurrency import run_concurrently
from airledger.functions.geo import point_ewkt
from airledger.functions.times import month_start
from airledger.operators import constraints
from airledger.operators.integrity import (
    ID_COLUMNS,
    get_max_ids,
    union_tables,
    with_match_flag,
)
from airledger.scratch import checkpoint
from airledger.sources.export import EXPORT_TABLES, Export
from airledger.store import MetadataEntry, Store, append, replace
from airledger.tables import AUDIT_FINDINGS, CORE_TABLES, NODES, REJECTED_IMPORTS

HIGHEST_IDS = "highest_ids"

# Target bucket size for the registry and the hourly report, so that updating one node rewrites little
# data. The bucket count is capped to keep directory listings cheap for each day's report.
NODES_PER_BUCKET = 1_000
MAX_BUCKETS = 256


def get_highest_ids(store: Store) -> dict[str, int]:
    """Return the highest value ever assigned or referenced per ID column. New IDs start above it."""
    return dict.fromkeys(ID_COLUMNS.values(), 0) | store.note(HIGHEST_IDS, {})


def reserve_ids(store: Store, highest: Mapping[str, int]) -> MetadataEntry:
    """Build the metadata entry that advances the ID high-water marks, so ingestion avoids a fact table scan."""
    current_max_ids = get_highest_ids(store)
    return MetadataEntry(
        HIGHEST_IDS,
        {
            column: max(current_max_ids[column], highest[column])
            for column in current_max_ids
        },
    )


def resize_buckets(store: Store) -> None:
    """Rebucket once the node count calls for at least twice as many buckets, keeping rewrites rare."""
    if store.n_buckets < MAX_BUCKETS:
        target_buckets = store.read(NODES).count() // NODES_PER_BUCKET
        if target_buckets >= 2 * store.n_buckets:
            store.rebucket(min(target_buckets, MAX_BUCKETS))


def create_tables(store: Store, reset: bool = False) -> None:
    """Create the five core tables if missing, and register the store's tables as SQL views.

    With `reset`, every table in the store is dropped first.
    """
    store.create(*CORE_TABLES, reset=reset)
    store.register_views()


def import_tables(
    store: Store, export: Mapping[str, DataFrame], keep_orphans: bool = False
) -> None:
    """Load exported tables into the matching core tables, which must be empty.

    Missing columns are filled with defaults. Rows whose parent is missing or rejected are
    quarantined in `refused_imports`, unless `keep_orphans` is set.
    """
    targets = [table for table in CORE_TABLES if table.name in export]
    if non_empty_tables := [
        table.name for table in targets if not store.is_empty(table)
    ]:
        raise ValueError(
            f"{', '.join(non_empty_tables)} already hold rows; reset the store to import again"
        )

    table_dfs = {
        table.name: store.read(table) for table in CORE_TABLES if table not in targets
    }
    table_dfs |= {
        table.name: _add_defaults_and_derived_columns(table.name, export[table.name])
        for table in targets
    }
    changes = []
    if not keep_orphans:
        table_dfs, rejected_dfs = _split_orphans(table_dfs, imported=set(export))
        changes += [append(REJECTED_IMPORTS, df) for df in rejected_dfs]
    elif "readings" in export:
        table_dfs["readings"] = _with_packet_event_date(
            table_dfs["readings"], table_dfs["packets"]
        )
    changes += [append(table, table.padded(table_dfs[table.name])) for table in targets]

    if keyed_dfs := [df for name, df in export.items() if name != "measurements"]:
        changes.append(reserve_ids(store, get_max_ids(*keyed_dfs)))
    store.commit(*changes)
    if "nodes" in export:
        resize_buckets(store)


def audit_export(report_store: Store, export: Export) -> DataFrame:
    """Check an export's core tables against their constraints, without importing or modifying them.

    Overwrites `audit_findings` in `report_store` with the violations. Returns the violation count per rule.
    """
    tables = export.tables(*constraints.RULES)
    checks = (partial(constraints.findings, name, df) for name, df in tables.items())
    report_store.commit(
        replace(
            AUDIT_FINDINGS,
            reduce(DataFrame.union, run_concurrently(report_store.spark, *checks)),
        )
    )
    return constraints.summary(tables, report_store.read(AUDIT_FINDINGS))


def count_imported_rows(store: Store, export: Mapping[str, DataFrame]) -> DataFrame:
    """Return the read, rejected and stored row counts for each exported table."""
    rejected_df = store.read(REJECTED_IMPORTS)

    def count_rows(name: str) -> DataFrame:
        dfs_by_metric = {
            "n_read": export[name],
            "n_refused": rejected_df.filter(F.col("table_name") == name),
            "n_stored": store.read(store.tables[name]),
        }
        count_exprs = [
            f"count_if(tally = '{metric}') as {metric}" for metric in dfs_by_metric
        ]
        return union_tables(dfs_by_metric, "tally").selectExpr(
            f"'{name}' as table_name", *count_exprs
        )

    return reduce(DataFrame.union, map(count_rows, export))


def _add_defaults_and_derived_columns(name: str, df: DataFrame) -> DataFrame:
    """Add derived columns and defaults for missing columns to an exported table."""
    defaults = {
        "active": True,
        "attrs": "{}",
        "insert_ts": datetime.now(UTC).replace(microsecond=0),
    }
    derived_columns = {
        "nodes": {"geog": point_ewkt()},
        "packets": {"event_date": F.to_date("sensor_ts")},
        "measurements": {"source": F.lit("stored"), "event_month": month_start("ts")},
    }
    missing_columns = {
        column: F.lit(value)
        for column, value in defaults.items()
        if column not in df.columns
    }
    return df.withColumns(missing_columns | derived_columns.get(name, {}))


def _with_packet_event_date(readings: DataFrame, packets: DataFrame) -> DataFrame:
    packet_dates = packets.select("packet_id", "event_date")
    return readings.drop("event_date").join(packet_dates, "packet_id", "left")


def _split_orphans(
    table_dfs: dict[str, DataFrame], imported: set[str]
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Split imported child tables into valid and orphaned rows, parents first so that rejections cascade."""
    table_dfs, rejected_dfs = dict(table_dfs), []
    for name in ("sensors", "packets", "readings"):
        if name not in imported:
            continue
        if name == "readings":
            checked_df = _with_packet_event_date(table_dfs[name], table_dfs["packets"])
            checked_df = checkpoint(
                with_match_flag(
                    checked_df, table_dfs["sensors"], ["sensor_id"], "has_sensor"
                )
            )
            reason = F.expr(
                "case when event_date is null then 'unknown_packet'"
                " when not has_sensor then 'unknown_sensor' end"
            )
        else:
            checked_df = with_match_flag(
                table_dfs[name], table_dfs["nodes"], ["node_id"], "has_node"
            )
            reason = F.expr("if(has_node, null, 'unknown_node')")
        checked_df = checked_df.withColumn("reason", reason)
        row_json = F.to_json(F.struct(*EXPORT_TABLES[name].columns))
        table_dfs[name] = checked_df.filter("reason is null").drop("reason")
        rejected_dfs.append(
            checked_df.filter("reason is not null").withColumns(
                {"table_name": F.lit(name), "content": row_json}
            )
        )
    return table_dfs, rejected_dfs
