"""Streaming jobs that keep the core tables and the hourly report up to date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.plans.feeds import load_polls
from airledger.plans.hourly import ingest_and_report, refresh_hourly
from airledger.plans.ingest import ingest
from airledger.sources.envelopes import MESSAGE_FILES, OBSERVATION_FILES
from airledger.store import Store
from airledger.streaming.run import Run

# How often the JSON feed is polled.
POLL_INTERVAL = "6 hours"


def stream_telemetry(store: Store, folder: str, run: Run) -> StreamingQuery:
    """Ingest one stream of registrations, replacements and packets."""
    return run.start(MESSAGE_FILES.stream(store.spark, folder), store, ingest)


def stream_refresh_hourly(store: Store, folder: str, run: Run) -> StreamingQuery:
    """Ingest like `stream_telemetry` and refresh `hourly`, accounting for late packets and relabelling."""

    def process_batch(store: Store, messages: DataFrame) -> None:
        refresh_hourly(store)
        ingest_and_report(store, messages)

    store.reload()
    refresh_hourly(store)
    return run.start(MESSAGE_FILES.stream(store.spark, folder), store, process_batch)


def stream_observations(
    store: Store, folder: str, datastreams: DataFrame, run: Run
) -> StreamingQuery:
    """Load overlapping polls of the JSON feed, inserting only keys not already in `measurements`."""
    pages = OBSERVATION_FILES.stream(store.spark, folder)
    return run.start(pages, store, partial(load_polls, datastreams=datastreams))
