"""Jobs that load and clean the measurements table.

Each job reads only the month partitions affected by its input. Invalid pages and rows are quarantined
in `refused_feed_rows` in the same commit, and never block valid ones.
"""

import dataclasses
import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.pollutants import MEASUREMENT_KEY
from airledger.functions.times import EPOCH, month_start
from airledger.operators import bulletins, merging, observations
from airledger.operators.bulletins import ParseOptions
from airledger.operators.integrity import anti_join_stored
from airledger.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    fits_broadcast,
    checkpoint_lookup_table,
    estimate_total_bytes,
)
from airledger.sources.bulletin_files import list_deliveries, read_bulletins
from airledger.sources.envelopes import OBSERVATION_FILES
from airledger.sources.fetching import Downloader
from airledger.store import (
    Change,
    MetadataEntry,
    Store,
    append,
    collect_partition_names,
    replace,
)
from airledger.tables import (
    BULLETIN_STOPS,
    COMBINED_MEASUREMENTS,
    MEASUREMENTS,
    OBSERVATION_FETCHES,
    REJECTED_FEED_ROWS,
)

logger = logging.getLogger(__name__)

STAGES = (
    "backfill_bulletins",
    "refresh_bulletins",
    "backfill_observations",
    "poll_observations",
    "normalize_pollutants",
)

# Metadata key for the stage at which an unfinished workflow resumes.
NEXT_STAGE = "sync_next_stage"


class _ParsedBatch(NamedTuple):
    """Checkpointed lines or pairs, the month partitions of the valid ones, and the minimum seq.

    `is_small` is true if their keys can be broadcast, which avoids shuffling the stored table.
    """

    rows: DataFrame
    months: list[str]
    first_seq: int | None
    is_small: bool


def backfill_bulletins(
    store: Store,
    folder: str,
    conventions: ParseOptions = ParseOptions(),
    stop_at_gap: bool = True,
    again: bool = False,
) -> None:
    """Backfill the CSV feed, by default up to each run's first empty page. Existing rows are kept.

    Only new deliveries are read. Set `again` to reprocess all of them, e.g. after changing the settings.
    """
    lines, loaded_entry = _parse_bulletins(
        store, folder, "backfill", conventions, again
    )
    first_empty_pages = bulletins.find_first_empty_pages(
        lines.rows, store.read(BULLETIN_STOPS)
    )
    lines_to_load = (
        bulletins.truncate_at_empty_page(lines.rows, first_empty_pages)
        if stop_at_gap
        else lines.rows
    )
    store.commit(
        _insert_absent(
            store, conventions.candidates(lines_to_load), lines, "backfill_bulletins"
        ),
        _quarantine_bad_lines(store, lines.rows, lines.first_seq),
        replace(BULLETIN_STOPS, first_empty_pages),
        loaded_entry,
    )


def refresh_bulletins(
    store: Store,
    folder: str,
    stations: DataFrame,
    days: int = bulletins.REFRESH_DAYS,
    conventions: ParseOptions = ParseOptions(),
    again: bool = False,
) -> None:
    """Load the last `days` of the CSV feed for the listed stations. Existing rows are kept.

    Only new deliveries are read. Set `again` to reprocess all of them, e.g. after adding stations.
    """
    lines, loaded_entry = _parse_bulletins(store, folder, "refresh", conventions, again)
    candidates = bulletins.filter_recent_lines(
        conventions.candidates(lines.rows), stations, days
    )
    store.commit(
        _insert_absent(store, candidates, lines, "refresh_bulletins"),
        _quarantine_bad_lines(store, lines.rows, lines.first_seq),
        loaded_entry,
    )


def backfill_observations(store: Store, folder: str, datastreams: DataFrame) -> None:
    """Backfill the JSON feed's yearly history, upserting the most recently fetched value for each key."""
    pairs = _parse_observations(
        OBSERVATION_FILES.read(store.spark, folder), datastreams, "backfill"
    )
    store.commit(
        *_backfill(
            store,
            pairs,
            merging.get_latest_candidates(pairs.rows.filter("reason is null")),
        )
    )


def refetch_observation_history(
    store: Store, downloader: Downloader, datastreams: DataFrame, run_time: datetime
) -> int:
    """Refetch and load the JSON feed's full history to apply upstream revisions to the measurements.

    Each run downloads to its own subfolder and can be resumed with the same `run_time`. The outcome of
    each request is recorded in `observation_fetches`. Returns the number of failed requests, which
    leave stored values unchanged.
    """
    run_time = run_time.astimezone(UTC)
    downloader = dataclasses.replace(
        downloader,
        folder=f"{downloader.folder}/run-{run_time:%Y%m%dT%H%M%SZ}",
        seq_floor=store.read(OBSERVATION_FETCHES).agg(F.max("seq")).first()[0]
        or downloader.seq_floor,
    )
    n_failed = downloader.observation_history(datastreams, run_time.year, began=EPOCH)
    pages = observations.get_yearly_pages(
        OBSERVATION_FILES.read(store.spark, downloader.folder)
    )
    pairs = _parse_observations(pages, datastreams, "backfill")
    candidates = checkpoint(
        merging.get_latest_candidates(pairs.rows.filter("reason is null"))
    )
    outcomes = merging.summarise_fetch_outcomes(
        observations.build_yearly_requests(datastreams, run_time.year),
        pairs.rows,
        candidates,
        store.read(MEASUREMENTS, pairs.months),
    ).withColumn("run_date", F.lit(run_time.date()))
    report_change = replace(OBSERVATION_FETCHES, outcomes, [str(run_time.date())])
    store.commit(*_backfill(store, pairs, candidates), report_change)
    return n_failed


def poll_observations(store: Store, folder: str, datastreams: DataFrame) -> None:
    """Load the polled responses in a folder; see `load_polls`."""
    load_polls(store, OBSERVATION_FILES.read(store.spark, folder), datastreams)


def load_polls(store: Store, pages: DataFrame, datastreams: DataFrame) -> None:
    """Load each poll's ten latest observations. Existing keys are skipped, so overlaps add no duplicates."""
    pairs = _parse_observations(pages, datastreams, "poll")
    candidates = observations.get_latest_pairs_per_page(
        pairs.rows.filter("reason is null")
    )
    store.commit(
        _insert_absent(store, candidates, pairs, "poll_observations"),
        _quarantine_bad_pairs(store, pairs.rows, pairs.first_seq),
    )


def normalize_pollutants(store: Store) -> DataFrame:
    """Replace Italian pollutant names with chemical formulas. Returns the rows dropped in key collisions."""
    renamed, metrics = checkpoint_with_metrics(
        merging.rename_italian_pollutants(store.read(MEASUREMENTS)),
        months=collect_partition_names("event_month"),
    )
    merged = merging.merge_renamed_rows(
        store.read(MEASUREMENTS, metrics["months"]), renamed
    )
    dropped = renamed.filter("collides")
    rejected = dropped.selectExpr(
        "source as job",
        "seq",
        "'name_collision' as reason",
        "to_json(struct(station, renamed_from as pollutant, ts, value)) as content",
    )
    store.commit(
        replace(MEASUREMENTS, merged, metrics["months"]),
        _quarantine(store, "renaming", rejected),
    )
    return dropped


def repair_missing_markers(store: Store, bulletin_pages: DataFrame) -> None:
    """Replace stored missing-value markers with the values that the CSV feed published later."""
    repairs, metrics = checkpoint_with_metrics(
        merging.find_missing_value_repairs(store.read(MEASUREMENTS), bulletin_pages),
        months=collect_partition_names(month_start("ts")),
    )
    store.commit(
        _upsert_measurements(
            store, repairs, metrics["months"], "repair_missing_markers"
        )
    )


def combine_feeds(
    store: Store,
    bulletin_pages: DataFrame,
    observation_pages: DataFrame,
    datastreams: DataFrame,
) -> None:
    """Rebuild `combined_measurements` from all pages of both feeds."""
    combined = merging.combine_feeds(bulletin_pages, observation_pages, datastreams)
    store.commit(
        replace(
            COMBINED_MEASUREMENTS, combined.withColumn("event_month", month_start("ts"))
        )
    )


def audit_bulletins(store: Store, bulletin_pages: DataFrame) -> None:
    """Quarantine parse errors in CSV pages from any job, without loading measurements."""
    store.commit(_quarantine_bad_lines(store, bulletins.parse_lines(bulletin_pages)))


def audit_observations(
    store: Store, observation_pages: DataFrame, datastreams: DataFrame
) -> None:
    """Quarantine invalid records in JSON pages from any job, without loading measurements."""
    store.commit(
        _quarantine_bad_pairs(
            store, observations.parse_pairs_with_catalog(observation_pages, datastreams)
        )
    )


@dataclasses.dataclass(frozen=True)
class FeedInput:
    """Landing folders and catalogs for the two feeds."""

    bulletin_folder: str
    observation_folder: str
    stations: DataFrame
    datastreams: DataFrame


def sync_measurements(store: Store, feeds: FeedInput, stage: str | None = None) -> None:
    """Run the four loaders and pollutant normalization in order, or only the given `stage`.

    Progress is saved in the store's metadata, so the next call resumes at the first unfinished stage.
    """
    jobs: dict[str, Callable[[], object]] = {
        "backfill_bulletins": lambda: backfill_bulletins(store, feeds.bulletin_folder),
        "refresh_bulletins": lambda: refresh_bulletins(
            store, feeds.bulletin_folder, feeds.stations
        ),
        "backfill_observations": lambda: backfill_observations(
            store, feeds.observation_folder, feeds.datastreams
        ),
        "poll_observations": lambda: poll_observations(
            store, feeds.observation_folder, feeds.datastreams
        ),
        "normalize_pollutants": lambda: normalize_pollutants(store),
    }
    if stage is not None and stage not in jobs:
        raise ValueError(f"unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    store.create(MEASUREMENTS, REJECTED_FEED_ROWS)
    pending = STAGES[STAGES.index(store.note(NEXT_STAGE, STAGES[0])) :]
    for name in pending if stage is None else [stage]:
        logger.info("running %s", name)
        jobs[name]()
        if name == store.note(NEXT_STAGE, STAGES[0]):
            store.commit(
                MetadataEntry(
                    NEXT_STAGE, STAGES[(STAGES.index(name) + 1) % len(STAGES)]
                )
            )


def _parse_bulletins(
    store: Store, folder: str, job: str, conventions: ParseOptions, again: bool
) -> tuple[_ParsedBatch, MetadataEntry]:
    """Parse a job's pending deliveries. Returns the batch and a metadata entry marking them as loaded."""
    loaded_entry = MetadataEntry(
        f"loaded {job} {folder.rstrip('/')}", list_deliveries(store.spark, folder)
    )
    pending = set(loaded_entry.value) - set(
        [] if again else store.note(loaded_entry.name, [])
    )
    pages = read_bulletins(store.spark, folder, job, pending).drop(
        "date_from", "date_to"
    )
    return (
        _checkpoint_parsed(
            bulletins.parse_lines(pages).withColumn("ts", conventions.time()), job
        ),
        loaded_entry,
    )


def _parse_observations(
    pages: DataFrame, datastreams: DataFrame, job: str
) -> _ParsedBatch:
    is_malformed = F.isnull("seq")
    pages = pages.filter((F.col("job") == job) | is_malformed).withColumns(
        {
            "body": F.when(~is_malformed, F.col("body")),
            "content": F.when(is_malformed, F.col("body")),
        }
    )
    pairs = observations.parse_pairs_with_catalog(pages, datastreams).withColumn(
        "reason", F.when(is_malformed, "bad_envelope").otherwise(F.col("reason"))
    )
    return _checkpoint_parsed(
        pairs.drop("fetched_at", "range_start", "range_end", "start_ts", "result"), job
    )


def _checkpoint_parsed(df: DataFrame, job: str) -> _ParsedBatch:
    df, metrics = checkpoint_with_metrics(
        df,
        first_seq=F.min("seq"),
        months=collect_partition_names(month_start("ts"), where=F.isnull("reason")),
        key_bytes=estimate_total_bytes(df.select(*MEASUREMENT_KEY)),
        n_values=F.expr("count_if(reason is null)"),
        n_malformed=F.expr("count_if(reason is not null and position > 0)"),
        n_empty_pages=F.expr("count_if(position = 0)"),
    )
    logger.info(
        "%(job)s: %(n_values)d values, %(n_malformed)d malformed, %(n_empty_pages)d pages without data",
        {"job": job, **metrics},
    )
    is_small = fits_broadcast(df.sparkSession, metrics["key_bytes"])
    return _ParsedBatch(df, metrics["months"], metrics["first_seq"], is_small)


def _as_measurements(candidates: DataFrame, source: str) -> DataFrame:
    measurements = candidates.withColumns(
        {"source": F.lit(source), "event_month": month_start("ts")}
    )
    return MEASUREMENTS.padded(measurements)


def _insert_absent(
    store: Store, candidates: DataFrame, parsed: _ParsedBatch, source: str
) -> Change:
    deduplicated = merging.get_earliest_candidates(candidates)
    existing_keys = merging.get_existing_keys(store.read(MEASUREMENTS, parsed.months))
    if parsed.is_small:
        new_rows = anti_join_stored(deduplicated, existing_keys, MEASUREMENT_KEY)
    else:
        new_rows = deduplicated.join(
            existing_keys.hint("merge"), MEASUREMENT_KEY, "left_anti"
        )
    return append(MEASUREMENTS, _as_measurements(new_rows, source))


def _upsert_measurements(
    store: Store,
    updates: DataFrame,
    months: list[str],
    source: str,
    allow_broadcast: bool = True,
) -> Change:
    keys = updates.select(*MEASUREMENT_KEY)
    keys = checkpoint_lookup_table(keys) if allow_broadcast else keys.hint("merge")
    unchanged = store.read(MEASUREMENTS, months).join(
        keys, MEASUREMENT_KEY, "left_anti"
    )
    return replace(
        MEASUREMENTS, unchanged.unionByName(_as_measurements(updates, source)), months
    )


def _backfill(
    store: Store, pairs: _ParsedBatch, candidates: DataFrame
) -> tuple[Change, Change]:
    upsert = _upsert_measurements(
        store, candidates, pairs.months, "backfill_observations", pairs.is_small
    )
    return upsert, _quarantine_bad_pairs(store, pairs.rows, pairs.first_seq)


def _quarantine_bad_lines(
    store: Store, lines: DataFrame, first_seq: int | None = None
) -> Change:
    rejected = bulletins.get_parse_errors(lines).withColumnRenamed("line", "content")
    return _quarantine(store, "bulletins", rejected, first_seq)


def _quarantine_bad_pairs(
    store: Store, pairs: DataFrame, first_seq: int | None = None
) -> Change:
    return _quarantine(
        store, "observations", pairs.filter("reason is not null"), first_seq
    )


def _quarantine(
    store: Store, origin: str, rejected: DataFrame, first_seq: int | None = None
) -> Change:
    """Plan an append of rejected rows not yet quarantined. The check skips stored files below `first_seq`."""
    rejected = REJECTED_FEED_ROWS.padded(rejected.withColumn("origin", F.lit(origin)))
    existing = store.read(REJECTED_FEED_ROWS).filter(F.col("origin") == origin)
    if first_seq is not None:
        existing = existing.filter(f"seq is null or seq >= {first_seq}L")
    return append(REJECTED_FEED_ROWS, rejected.subtract(existing))
