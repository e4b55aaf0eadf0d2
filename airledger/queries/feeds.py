"""Queries for ingesting the two official feeds into the measurements table."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.concurrency import run_concurrently
from airledger.functions.pollutants import MEASUREMENT_KEY, MISSING_VALUE
from airledger.operators import bulletins, merging, observations
from airledger.plans import feeds
from airledger.queries.rehearsal import JobSandbox
from airledger.sources.bulletin_files import read_bulletins
from airledger.sources.envelopes import OBSERVATION_FILES
from airledger.sources.export import Export
from airledger.sources.feed_requests import from_archive
from airledger.sources.fetching import Downloader
from airledger.tables import (
    COMBINED_MEASUREMENTS,
    MEASUREMENTS,
    OBSERVATION_FETCHES,
    REJECTED_FEED_ROWS,
)


def fetch_feed_pages(
    spark: SparkSession, sf_dir: str, last_year: int = 2024
) -> DataFrame:
    """Download both feeds' history from the export's archived pages, stopping halfway and resuming.

    Returns each downloaded page with its run or datastream ID as `source_id` and its line or pair count.
    """
    sandbox = JobSandbox(spark, sf_dir)
    export = sandbox.export

    def download(table_name: str, job: Callable[..., int], *args) -> str:
        downloader = Downloader(
            from_archive,
            sandbox.folder(table_name),
            attempts=1,
            archive=export[table_name],
        )
        job(replace(downloader, parts=2, max_parts=1), *args)
        job(downloader, *args)
        return downloader.folder

    runs = bulletins.get_backfill_runs(export["bulletin_pages"])
    datastreams = export["datastreams"]
    csv_dir, json_dir = run_concurrently(
        spark,
        partial(download, "bulletin_pages", Downloader.bulletin_runs, runs),
        partial(
            download,
            "observation_pages",
            Downloader.observation_history,
            datastreams,
            last_year,
        ),
    )
    csv_pages = bulletins.with_data_lines(read_bulletins(spark, csv_dir)).selectExpr(
        "'bulletins' as feed",
        "run_id as source_id",
        "date_from",
        "date_to",
        "coalesce(array_size(lines), 0L) as n_entries",
    )
    json_pages = observations.with_pairs(
        OBSERVATION_FILES.read(spark, json_dir)
    ).selectExpr(
        "'observations'",
        "datastream_id",
        "date(range_start)",
        "date(range_end)",
        "n_pairs",
    )
    return csv_pages.union(json_pages)


def refetch_observation_history(
    spark: SparkSession,
    sf_dir: str,
    run_times: Sequence[datetime] = (
        datetime(2024, 4, 1, tzinfo=UTC),
        datetime(2024, 4, 3, tzinfo=UTC),
    ),
) -> DataFrame:
    """Fetch and load the JSON feed's full history at each run time, and report what each request changed.

    Each response is the latest page archived in the export before the run time, identified by `seq`.
    """
    sandbox = JobSandbox(spark, sf_dir, "measurements")
    export, response_dfs = sandbox.export, []
    for run_time in run_times:
        archive = export["observation_pages"].filter(F.col("fetched_at") < run_time)
        downloader = Downloader(
            from_archive, sandbox.folder("pages"), attempts=1, archive=archive
        )
        feeds.refetch_observation_history(
            sandbox.store, downloader, export["datastreams"], run_time
        )
        response_dfs.append(
            observations.get_latest_responses(archive).withColumn(
                "run_date", F.lit(run_time.date())
            )
        )
    join_keys = ["run_date", *observations.YEARLY_REQUEST_KEY]
    outcomes = sandbox.store.read(OBSERVATION_FETCHES).drop("seq")
    joined_df = outcomes.join(reduce(DataFrame.union, response_dfs), join_keys, "left")
    return joined_df.select(
        "run_date", *OBSERVATION_FETCHES.without("run_date").columns
    )


def backfill_bulletins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the CSV feed without overwriting existing rows. `seq` identifies a new row's source page."""
    sandbox, landing_dir = _landed(spark, sf_dir, "bulletin_pages", "backfill")
    feeds.backfill_bulletins(sandbox.store, landing_dir)
    return _read_measurements(sandbox, "seq")


def refresh_bulletins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV feed's last week for the listed stations without overwriting existing rows."""
    sandbox, landing_dir = _landed(spark, sf_dir, "bulletin_pages", "refresh")
    feeds.refresh_bulletins(sandbox.store, landing_dir, sandbox.export["stations"])
    return _read_measurements(sandbox, "seq")


def backfill_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the JSON feed's history; `old_value` holds the previously stored value."""
    sandbox, landing_dir = _landed(spark, sf_dir, "observation_pages", "backfill")
    previous_df = _read_measurements(sandbox).withColumnRenamed("value", "old_value")
    feeds.backfill_observations(
        sandbox.store, landing_dir, sandbox.export["datastreams"]
    )
    return _read_measurements(sandbox, "seq").join(previous_df, MEASUREMENT_KEY, "left")


def poll_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ten latest observations from each poll without overwriting existing rows."""
    sandbox, landing_dir = _landed(spark, sf_dir, "observation_pages", "poll")
    feeds.poll_observations(sandbox.store, landing_dir, sandbox.export["datastreams"])
    return _read_measurements(sandbox, "seq")


def normalize_pollutants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize Italian pollutant names to formulas; `dropped_value` is the value lost to a key conflict."""
    sandbox = JobSandbox(spark, sf_dir, "measurements")
    dropped_df = feeds.normalize_pollutants(sandbox.store)
    dropped_values = dropped_df.selectExpr(*MEASUREMENT_KEY, "value as dropped_value")
    return _read_measurements(sandbox, "renamed_from").join(
        dropped_values, MEASUREMENT_KEY, "left"
    )


def sync_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the four loaders and pollutant normalization; `source` is the stage that last wrote a value."""
    sandbox = JobSandbox(
        spark, sf_dir, "bulletin_pages", "observation_pages", "measurements"
    )
    feed_input = feeds.FeedInput(
        sandbox.folder("bulletin_pages"),
        sandbox.folder("observation_pages"),
        **sandbox.export.tables("stations", "datastreams"),
    )
    feeds.sync_measurements(sandbox.store, feed_input)
    return _read_measurements(sandbox, "source")


def repair_missing_markers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace stored missing-value sentinels with CSV feed values, and list every row that had a sentinel."""
    sandbox = JobSandbox(spark, sf_dir, "measurements")
    feeds.repair_missing_markers(sandbox.store, sandbox.export["bulletin_pages"])
    return _read_measurements(sandbox, "seq").filter(
        f"value = {MISSING_VALUE} or seq is not null"
    )


def combine_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge both feeds into one table, with pollutant names and hours aligned."""
    sandbox = JobSandbox(spark, sf_dir)
    tables = sandbox.export.tables("bulletin_pages", "observation_pages", "datastreams")
    feeds.combine_feeds(sandbox.store, **tables)
    return sandbox.store.read(COMBINED_MEASUREMENTS).drop("event_month")


def quarantine_bulletins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List unreadable CSV pages and malformed lines with their rejection reasons."""
    sandbox = JobSandbox(spark, sf_dir)
    feeds.audit_bulletins(sandbox.store, sandbox.export["bulletin_pages"])
    rejected_df = sandbox.store.read(REJECTED_FEED_ROWS)
    return rejected_df.selectExpr(
        "seq", "position as line_no", "reason", "content as line"
    )


def quarantine_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List JSON responses and pairs that cannot be loaded, with their rejection reasons."""
    sandbox = JobSandbox(spark, sf_dir)
    tables = sandbox.export.tables("observation_pages", "datastreams")
    feeds.audit_observations(sandbox.store, **tables)
    rejected_df = sandbox.store.read(REJECTED_FEED_ROWS)
    return rejected_df.selectExpr(
        "seq", "position as pair_no", "datastream_id", "job", "reason"
    )


def plan_bulletin_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan each CSV backfill's 90-day request windows, and report which are still pending."""
    pages = Export(spark, sf_dir)["bulletin_pages"]
    return bulletins.plan_windows(
        bulletins.get_backfill_runs(pages).drop("station_list"), pages
    )


def observation_counts(
    spark: SparkSession, sf_dir: str, last_year: int = 2024
) -> DataFrame:
    """Plan the JSON backfill's yearly requests, and count the observations each returned."""
    tables = Export(spark, sf_dir).tables("datastreams", "observation_pages")
    return observations.count_observations(**tables, last_year=last_year)


def observations_in_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which observations are omitted by a request with exclusive time bounds and a row limit."""
    return observations.observations_in_range(
        Export(spark, sf_dir)["observation_pages"]
    )


def observation_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every revision of a published value across JSON responses."""
    return observations.observation_revisions(
        Export(spark, sf_dir)["observation_pages"]
    )


def clean_bulletins_local_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the CSV feed losslessly: use local time, preserve decimals and drop missing-value sentinels."""
    return bulletins.clean_local_time(Export(spark, sf_dir)["bulletin_pages"])


def feed_disagreements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the two feeds per series."""
    tables = Export(spark, sf_dir).tables(
        "bulletin_pages", "observation_pages", "datastreams"
    )
    return merging.feed_disagreements(**tables)


def _landed(
    spark: SparkSession, sf_dir: str, pages: str, job: str
) -> tuple[JobSandbox, str]:
    sandbox = JobSandbox(
        spark, sf_dir, pages, "measurements", landing={pages: F.col("job") == job}
    )
    return sandbox, sandbox.folder(pages)


def _read_measurements(sandbox: JobSandbox, *lineage_columns: str) -> DataFrame:
    return sandbox.store.read(MEASUREMENTS).select(
        *MEASUREMENT_KEY, "value", *lineage_columns
    )
