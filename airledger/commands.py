"""CLI commands for running jobs. A `catalog` is an export with `stations` and `datastreams` tables."""

from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.bulletins import REFRESH_DAYS, ParseOptions
from airledger.operators.clocks import MAX_CLOCK_ERROR
from airledger.operators.integrity import ID_COLUMNS
from airledger.plans import feeds, hourly, maintenance, modelling, setup
from airledger.plans import ingest as ingestion
from airledger.queries.index import QUERIES
from airledger.reporting import REPORTS, run_report
from airledger.sources.bulletin_files import read_bulletins
from airledger.sources.envelopes import MESSAGE_FILES, OBSERVATION_FILES
from airledger.sources.export import Export, write_export
from airledger.sources.feed_requests import UrlFetcher
from airledger.sources.fetching import Downloader
from airledger.store import Store
from airledger.streaming import loaders, monitors, no2_matches
from airledger.streaming.run import Run
from airledger.tables import (
    CORE_TABLES,
    MEASUREMENTS,
    NODES,
    PACKETS,
    READINGS,
    SENSORS,
    Table,
)

MESSAGE_STREAMS = {
    "telemetry": loaders.stream_telemetry,
    "hourly": loaders.stream_refresh_hourly,
    "node-status": monitors.stream_node_status,
    "drop-resent": monitors.stream_drop_resent,
    "sender-sessions": monitors.stream_sender_sessions,
    "iaq-alerts": monitors.stream_iaq_alerts,
}

DELETE_HANDLERS = {
    "nodes": maintenance.delete_nodes,
    "sensors": maintenance.delete_sensors,
    "packets": maintenance.delete_packets,
}

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def init(
    store: Store,
    *,
    reset: bool = False,
    export: Export | None = None,
    keep_orphans: bool = False,
) -> None:
    """Create a store's tables if missing, or reset them, and optionally import an export.

    After a reset, streams need a new checkpoint directory (--progress) to reprocess their files.
    """
    tables = (
        {table.name: export.as_written(table.name) for table in CORE_TABLES}
        if export
        else {}
    )
    setup.create_tables(store, reset)
    if tables:
        setup.import_tables(store, tables, keep_orphans)
        setup.count_imported_rows(store, tables).show()


@command
def audit(export: Export, report: Store) -> None:
    """Validate an export against the table constraints and store the rows that violate them."""
    setup.audit_export(report, export).filter("n_broken > 0").show(100)


@command
def ingest(store: Store, messages: str, *, kinds: str | None = None) -> None:
    """Ingest a directory of node messages, optionally filtered by kind (at least "register,replace")."""
    ingestion.ingest_folder(store, messages, kinds.split(",") if kinds else None)


@command
def recover_packets(store: Store) -> None:
    """Load quarantined packets whose node has since been registered."""
    ingestion.recover_early_packets(store)


@command
def ingest_to_hourly(messages: str, report: Store, *, registry: Export) -> None:
    """Build an hourly report from a directory of messages and an export of nodes and sensors."""
    ingestion.ingest_to_hourly(report, messages, **registry.tables("nodes", "sensors"))


@command
def refresh_hourly(store: Store) -> None:
    """Refresh the stored hourly report."""
    hourly.refresh_hourly(store)


@command
def stream(
    job: Literal[*MESSAGE_STREAMS],
    store: Store,
    messages: str,
    *,
    progress: str,
    every: str | None = None,
    max_seqs: int | None = None,
) -> None:
    """Run a streaming job on incoming messages, once or at a trigger interval such as "1 minute"."""
    MESSAGE_STREAMS[job](
        store, messages, Run(progress, every, max_seqs)
    ).awaitTermination()


@command
def stream_observations(
    store: Store,
    pages: str,
    *,
    catalog: Export,
    progress: str,
    every: str = loaders.POLL_INTERVAL,
    once: bool = False,
    max_seqs: int | None = None,
) -> None:
    """Load polled JSON feed pages every six hours by default, or process the available pages once."""
    config = Run(progress, None if once else every, max_seqs)
    loaders.stream_observations(
        store, pages, catalog["datastreams"], config
    ).awaitTermination()


@command
def stream_no2(
    store: Store,
    messages: str,
    pages: str,
    *,
    catalog: Export,
    progress: str,
    every: str | None = None,
    max_seqs: int | None = None,
) -> None:
    """Join packets from the store's nodes with the NO2 observations polled for their stations."""
    catalog_tables = catalog.tables("stations", "datastreams")
    no2_matches.stream_packets_with_no2(
        store,
        messages,
        pages,
        store.read(NODES),
        **catalog_tables,
        run=Run(progress, every, max_seqs),
    ).awaitTermination()


@command
def fetch(
    what: Literal[
        "bulletin-history", "recent-bulletins", "observation-history", "polls"
    ],
    folder: str,
    *,
    url: str,
    catalog: Export,
    today: date | None = None,
    connections: int | None = None,
    parts: int | None = None,
    refetch: bool = False,
) -> None:
    """Download pages of an official feed to a directory. Rerun to resume.

    For the JSON feed, years downloaded before they ended are fetched again. --refetch fetches all years.
    """
    downloader = Downloader(UrlFetcher(url), folder, connections, parts)
    today = today or datetime.now(UTC).date()
    match what:
        case "bulletin-history":
            n_failed = downloader.bulletin_history(catalog["stations"], today)
        case "recent-bulletins":
            n_failed = downloader.recent_bulletins(catalog["stations"], today)
        case "observation-history":
            run_options = {
                "began": datetime.combine(today, time(), UTC),
                "refetch": refetch,
            }
            n_failed = downloader.observation_history(
                catalog["datastreams"], today.year, **run_options
            )
        case "polls":
            n_failed = downloader.newest_observations(catalog["datastreams"])
    if n_failed:
        raise SystemExit(
            f"{n_failed} requests failed; run again with --today {today} to resume"
        )


@command
def refetch_observations(
    store: Store,
    folder: str,
    *,
    url: str,
    catalog: Export,
    run_time: datetime | None = None,
    connections: int | None = None,
) -> None:
    """Refetch and load the JSON feed's full history to pick up revised measurements."""
    downloader = Downloader(UrlFetcher(url), folder, connections)
    run_time = run_time or datetime.now(UTC).replace(microsecond=0)
    if n_failed := feeds.refetch_observation_history(
        store, downloader, catalog["datastreams"], run_time
    ):
        raise SystemExit(
            f"{n_failed} requests failed; resume with --run-time {run_time.isoformat()}"
        )


@command
def backfill_bulletins(
    store: Store,
    pages: str,
    *,
    past_gaps: bool = False,
    next_midnight: bool = False,
    zone: str = "UTC",
    drop_missing: bool = False,
    again: bool = False,
) -> None:
    """Backfill CSV feed history from new deliveries (all with --again), keeping existing rows on conflict."""
    parse_options = ParseOptions(next_midnight, zone, drop_missing)
    feeds.backfill_bulletins(
        store, pages, parse_options, stop_at_gap=not past_gaps, again=again
    )


@command
def refresh_bulletins(
    store: Store,
    pages: str,
    *,
    catalog: Export,
    days: int = REFRESH_DAYS,
    next_midnight: bool = False,
    zone: str = "UTC",
    drop_missing: bool = False,
    again: bool = False,
) -> None:
    """Load recent days of the CSV feed for the catalog's stations, keeping existing rows on conflict."""
    parse_options = ParseOptions(next_midnight, zone, drop_missing)
    feeds.refresh_bulletins(
        store, pages, catalog["stations"], days, parse_options, again
    )


@command
def backfill_observations(store: Store, pages: str, *, catalog: Export) -> None:
    """Upsert the JSON feed's history into the measurements table."""
    feeds.backfill_observations(store, pages, catalog["datastreams"])


@command
def poll_observations(store: Store, pages: str, *, catalog: Export) -> None:
    """Load polled JSON feed pages into the measurements table, keeping existing rows on conflict."""
    feeds.poll_observations(store, pages, catalog["datastreams"])


@command
def normalize_pollutants(store: Store) -> None:
    """Replace Italian pollutant names with their chemical formulas."""
    feeds.normalize_pollutants(store)


@command
def sync(
    store: Store,
    *,
    bulletins: str,
    observations: str,
    catalog: Export,
    stage: Literal[*feeds.STAGES] | None = None,
) -> None:
    """Run or resume the four feed loaders and pollutant name normalization, or run a single stage."""
    feed_input = feeds.FeedInput(
        bulletins, observations, **catalog.tables("stations", "datastreams")
    )
    feeds.sync_measurements(store, feed_input, stage)


@command
def repair_markers(store: Store, pages: str) -> None:
    """Replace stored missing-value markers with values that the CSV feed published later."""
    feeds.repair_missing_markers(store, read_bulletins(store.spark, pages))


@command
def combine_feeds(
    store: Store, *, bulletins: str, observations: str, catalog: Export
) -> None:
    """Rebuild the table that combines both feeds, with names and hours aligned."""
    json_pages = OBSERVATION_FILES.read(store.spark, observations).dropna(subset="seq")
    feeds.combine_feeds(
        store,
        read_bulletins(store.spark, bulletins),
        json_pages,
        catalog["datastreams"],
    )


@command
def upsert_readings(
    store: Store, export: Export, *, validate_only: bool = False
) -> None:
    """Upsert an export's staged readings, or only split them into valid and rejected rows."""
    staged_readings = export["staged_readings"]
    if validate_only:
        maintenance.validate_staged_readings(
            store, staged_readings, **_read_tables(store, PACKETS, SENSORS)
        )
    else:
        maintenance.upsert_readings(store, staged_readings)


@command
def delete(table: Literal[*DELETE_HANDLERS], store: Store, *, where: str) -> None:
    """Delete rows matching a SQL predicate, cascading to all dependent rows."""
    DELETE_HANDLERS[table](store, where)


@command
def purge(store: Store, *, before: datetime) -> None:
    """Delete old packets and all retired sensors with their readings, and list unused directories."""
    maintenance.purge_telemetry(store, before)
    print(*store.unused_folders(), sep="\n")


@command
def drop_resent(store: Store) -> None:
    """Deduplicate stored packets, keeping the earliest copy."""
    maintenance.drop_resent_packets(store)


@command
def repair_clocks(store: Store, *, max_error_days: int = MAX_CLOCK_ERROR.days) -> None:
    """Correct packet timestamps where the node's clock was unset, off by years or running ahead."""
    maintenance.repair_packet_clocks(store, timedelta(max_error_days))


@command
def change_ids(table: Literal[*ID_COLUMNS], store: Store, changes: str) -> None:
    """Remap IDs using a Parquet mapping table with columns such as node_id and new_node_id."""
    maintenance.change_ids(
        store, maintenance.KEYED_TABLES[table], store.spark.read.parquet(changes)
    )


@command
def renumber(store: Store) -> None:
    """Assign consecutive IDs to nodes, sensors and packets."""
    maintenance.renumber_ids(store)


@command
def compact(store: Store, *, max_folders: int = 1) -> None:
    """Compact fragmented partitions and list the directories the store no longer uses."""
    store.compact(max_folders)
    print(*store.unused_folders(), sep="\n")


@command
def report(
    name: Literal[*REPORTS],
    store: Store,
    *,
    catalog: Export | None = None,
    messages: str | None = None,
    bulletins: str | None = None,
    observations: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> None:
    """Compute a report, then preview it or write it to an export directory."""
    inputs = catalog.tables("stations", "datastreams") if catalog else {}
    if messages:
        inputs["node_messages"] = MESSAGE_FILES.read(store.spark, messages).dropna(
            subset="seq"
        )
    if bulletins:
        inputs["bulletin_pages"] = read_bulletins(store.spark, bulletins)
    if observations:
        inputs["observation_pages"] = OBSERVATION_FILES.read(
            store.spark, observations
        ).dropna(subset="seq")
    _show_or_export(
        run_report(store, name, **inputs, first_day=first_day, last_day=last_day),
        name,
        output,
    )


@command
def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    export: str,
    *,
    output: str | None = None,
) -> None:
    """Run any report or job on an export without modifying it, then preview or write the result."""
    _show_or_export(QUERIES[name](spark, export), name, output)


@command
def sql(store: Store, statement: str, *, output: str | None = None) -> None:
    """Run SQL on a store's tables, then preview the result or write it to an export directory."""
    store.register_views()
    _show_or_export(store.spark.sql(statement), "result", output)


@command
def train_no2(store: Store, *, catalog: Export, test_from: datetime) -> None:
    """Train and save the fleet-wide NO2 model, holding out data from --test-from onwards."""
    tables = _read_tables(store, *CORE_TABLES)
    modelling.train_no2_model(
        store, **tables, stations=catalog["stations"], test_from=test_from
    )


@command
def estimate_no2(
    store: Store, *, first_day: date | None = None, output: str | None = None
) -> None:
    """Score telemetry with the saved NO2 model, optionally starting from a given date."""
    days = [
        day for day in store.partitions(PACKETS) if day >= str(first_day or date.min)
    ]
    telemetry = (
        store.read(PACKETS, days),
        store.read(READINGS, days),
        store.read(SENSORS),
    )
    _show_or_export(modelling.estimate_no2(store, *telemetry), "no2_estimates", output)


@command
def transfer_calibrations(store: Store, *, catalog: Export) -> None:
    """Propagate calibrations from reference stations to sensors and store the calibrated concentrations."""
    modelling.transfer_calibrations(
        store, **_read_tables(store, *CORE_TABLES), stations=catalog["stations"]
    )


@command
def forecast(store: Store, *, cutoff: datetime) -> None:
    """Store a day-ahead forecast for every official time series. The cutoff must be on the hour."""
    modelling.forecast_pollutants(store, store.read(MEASUREMENTS), cutoff)


def _read_tables(store: Store, *tables: Table) -> dict[str, DataFrame]:
    return {table.name: store.read(table) for table in tables}


def _show_or_export(df: DataFrame, name: str, output: str | None) -> None:
    if output is None:
        df.show(truncate=40)
    else:
        write_export(df, output, name)
