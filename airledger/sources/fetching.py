"""Download feed pages in parallel to the landing directories that the loaders read.

Requests are planned as a DataFrame, completed ones are filtered out, and executors fetch the rest. Each
request is all-or-nothing: if one response fails after retries, none are written. Rerunning a job resumes it.
"""

import logging
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.files import Directory
from airledger.operators import bulletins, observations
from airledger.scratch import checkpoint_with_metrics, materialize_with_metrics
from airledger.sources.bulletin_files import land_bulletins, read_bulletins
from airledger.sources.envelopes import OBSERVATION_FILES
from airledger.sources.feed_requests import (
    BulletinRequest,
    Fetcher,
    ObservationRequest,
    Request,
)

logger = logging.getLogger(__name__)

STATIONS_PER_REQUEST = 8
BULLETIN_REQUEST_KEY = ["station_list", "date_from", "date_to"]

# By default, a download is split into parts of about this many requests per connection.
REQUESTS_PER_PART = 200

# Each write has a fixed overhead, so parts are combined while their total duration stays under this limit.
SECONDS_PER_LANDING = 60

# Number of hash buckets used to assign request chains to parts.
N_HASH_BUCKETS = 1 << 20


class _Feed(NamedTuple):
    """Feed definition. Requests sharing a `chain` key (a few dozen) run sequentially, latest `end` first."""

    request: type[Request]
    chain: str
    end: str
    land: Callable[[DataFrame, str], None]


def _land_observations(pages: DataFrame, folder: str) -> None:
    OBSERVATION_FILES.land(
        pages.withColumn("body", F.decode("body", "utf-8")).drop("range_year"), folder
    )


_BULLETINS = _Feed(BulletinRequest, "run_id", "date_to", land_bulletins)
_OBSERVATIONS = _Feed(
    ObservationRequest, "datastream_id", "range_end", _land_observations
)


@dataclass(frozen=True)
class Downloader:
    """Downloads one feed's pages to `folder`. Each public method returns the number of pending requests.

    - `connections` is the number of concurrent fetch tasks and defaults to one per core.
    - Results are written in `parts`, so a killed job loses only the part in progress. Set `max_parts`
      to stop cleanly after that many parts.
    - `archive` holds complete responses fetched earlier, for example from an export. Each backfill
      request carries the latest one as `archived`, which the fetcher may reuse.
    - New pages get seqs greater than both `seq_floor` and any seq in the folder. A JSON page identical
      to its archived version keeps its seq.
    """

    fetch: Fetcher
    folder: str
    connections: int | None = None
    parts: int | None = None
    max_parts: int | None = None
    attempts: int = 3
    retry_seconds: float = 1.0
    archive: DataFrame | None = None
    seq_floor: int = 0

    def bulletin_history(
        self, stations: DataFrame, today: date, first_day: date = bulletins.FIRST_DAY
    ) -> int:
        """Fetch 90-day pages backwards from `today` until one is empty. Pass the same `today` to resume."""
        return self.bulletin_runs(_plan_runs(stations, "backfill", today), first_day)

    def bulletin_runs(
        self, runs: DataFrame, first_day: date = bulletins.FIRST_DAY
    ) -> int:
        """Backfill like `bulletin_history`, for runs defined by `run_id`, `station_list` and `run_day`."""
        existing_pages = self._landed(runs, read_bulletins)
        plan = bulletins.plan_windows(runs, existing_pages, first_day)
        requests = plan.filter("to_fetch").selectExpr(
            "'backfill' as job", "run_id", *BULLETIN_REQUEST_KEY
        )
        if self.archive is not None:
            latest_archived = self.archive.groupBy(*BULLETIN_REQUEST_KEY).agg(
                F.max_by("body", "seq").alias("archived")
            )
            requests = requests.join(latest_archived, BULLETIN_REQUEST_KEY, "left")
        return self._download(requests, _BULLETINS, existing_pages)

    def recent_bulletins(
        self,
        stations: DataFrame,
        today: date,
        lookback_days: int = bulletins.REFRESH_DAYS,
    ) -> int:
        """Fetch the last `lookback_days` days of the CSV feed."""
        date_range = {
            "date_from": F.lit(today - timedelta(lookback_days)),
            "date_to": F.lit(today),
        }
        requests = (
            _plan_runs(stations, "refresh", today)
            .withColumns(date_range)
            .drop("run_day")
        )
        return self._download(
            requests, _BULLETINS, self._landed(stations, read_bulletins)
        )

    def observation_history(
        self,
        datastreams: DataFrame,
        last_year: int,
        first_year: int = observations.FIRST_YEAR,
        began: datetime | None = None,
        refetch: bool = False,
    ) -> int:
        """Backfill each datastream by calendar year, following the feed's pagination.

        Years fetched since the run's start time, `began`, are skipped so that an interrupted run can resume.
        Years fetched after they ended are also skipped, unless `refetch` is set to pick up revisions.
        """
        existing_pages = self._landed(datastreams, OBSERVATION_FILES.read)
        is_current = F.col("fetched_at") >= (began or datetime.now(UTC))
        is_final = F.lit(not refetch) & (F.col("fetched_at") >= F.col("range_end"))
        pages = observations.get_yearly_pages(
            existing_pages.filter(is_current | is_final)
        )
        completed = observations.with_pairs(pages).filter("is_json")
        yearly_requests = observations.build_yearly_requests(
            datastreams, last_year, first_year
        )
        requests = yearly_requests.join(
            completed, observations.YEARLY_REQUEST_KEY, "left_anti"
        ).selectExpr(
            "'backfill' as job",
            *observations.YEARLY_REQUEST_KEY,
            "timestamp(make_date(range_year, 1, 1)) as range_start",
            "timestamp(make_date(range_year + 1, 1, 1)) as range_end",
        )
        if self.archive is not None:
            latest_archived = observations.get_latest_responses(
                self.archive
            ).selectExpr(
                *observations.YEARLY_REQUEST_KEY, "seq", "binary(body) as archived"
            )
            requests = requests.join(
                latest_archived, observations.YEARLY_REQUEST_KEY, "left"
            )
        return self._download(requests, _OBSERVATIONS, existing_pages)

    def newest_observations(self, datastreams: DataFrame) -> int:
        """Poll every datastream once."""
        requests = datastreams.selectExpr(
            "'poll' as job",
            "datastream_id",
            "timestamp(null) as range_start",
            "timestamp(null) as range_end",
        )
        return self._download(
            requests, _OBSERVATIONS, self._landed(datastreams, OBSERVATION_FILES.read)
        )

    def _landed(self, df: DataFrame, read_pages: Callable[..., DataFrame]) -> DataFrame:
        Directory(df.sparkSession, self.folder).create()
        return read_pages(df.sparkSession, self.folder)

    def _download(
        self, requests: DataFrame, feed: _Feed, existing_pages: DataFrame
    ) -> int:
        optional_columns = {
            "seq": "bigint",
            "archived": "binary",
            "fetched_at": "timestamp",
            "body": "binary",
        }
        requests = requests.selectExpr(
            "*",
            *(
                f"{dtype}(null) as {name}"
                for name, dtype in optional_columns.items()
                if name not in requests.columns
            ),
            f"pmod(xxhash64({feed.chain}), {N_HASH_BUCKETS}) as lot",
        )
        requests, request_metrics = materialize_with_metrics(
            requests.orderBy("lot"), n=F.count("*"), highest_seq=F.max("seq")
        )
        n_tasks = (
            self.connections or requests.sparkSession.sparkContext.defaultParallelism
        )
        n_parts = self.parts or math.ceil(
            request_metrics["n"] / (n_tasks * REQUESTS_PER_PART)
        )
        n_parts_to_run = len(range(n_parts)[: self.max_parts])
        seq_bounds = (
            self.seq_floor,
            request_metrics["highest_seq"],
            existing_pages.agg(F.max("seq")).first()[0],
        )
        highest_seq = max(seq or 0 for seq in seq_bounds)
        n_failed = 0
        fetch_partition = partial(
            replace(self, archive=None)._answers, kind=feed.request, chain=feed.chain
        )
        for start, end in _iter_adaptive_ranges(
            n_parts_to_run, 0 if self.parts else SECONDS_PER_LANDING
        ):
            new_seq = F.monotonically_increasing_id() + (highest_seq + 1)
            pages = (
                requests.filter(
                    _is_at_or_after_part(start, n_parts)
                    & ~_is_at_or_after_part(end, n_parts)
                )
                .repartition(n_tasks, feed.chain)
                .sortWithinPartitions(feed.chain, F.desc(feed.end))
                .mapInArrow(fetch_partition, requests.schema)
                .withColumn(
                    "seq", F.coalesce(F.expr("if(body = archived, seq, null)"), new_seq)
                )
                .drop("archived", "lot")
            )
            pages, page_metrics = checkpoint_with_metrics(
                pages,
                highest_seq=F.max("seq"),
                n_failed=F.expr("count_if(body is null)"),
            )
            feed.land(pages.filter("body is not null"), self.folder)
            highest_seq = max(highest_seq, page_metrics["highest_seq"] or 0)
            n_failed = n_failed + page_metrics["n_failed"]
        return n_failed + (
            requests.filter(_is_at_or_after_part(n_parts_to_run, n_parts)).count()
            if n_parts_to_run < n_parts
            else 0
        )

    def _answers(
        self, batches: Iterator[pa.RecordBatch], kind: type[Request], chain: str
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per response, or one row with a null `body` per failed request.

        Once a chain reaches its last page, its remaining requests are skipped.
        """
        finished_chain = None
        for batch in batches:
            for row in batch.to_pylist():
                if row[chain] == finished_chain:
                    continue
                request = kind(*(row.get(field.name) for field in fields(kind)))
                bodies = self._whole_answer(request) or [None]
                if request.is_last(bodies[-1]):
                    finished_chain = row[chain]
                pages = [
                    row | {"fetched_at": datetime.now(UTC), "body": body}
                    for body in bodies
                ]
                yield pa.RecordBatch.from_pylist(pages, batch.schema)

    def _whole_answer(self, request: Request | None) -> list[bytes] | None:
        """Fetch all pages of a request. Return None if one fails or the pagination links form a cycle."""
        bodies = {}
        while request is not None:
            if request in bodies or (response := self._response(request)) is None:
                return None
            bodies[request], request = response
        return list(bodies.values())

    def _response(self, request: Request) -> tuple[bytes, Request | None] | None:
        for attempt in range(self.attempts):
            time.sleep(self.retry_seconds * (2**attempt - 1))
            try:
                body = self.fetch(request)
                return body, request.continuation(body)
            except (OSError, HTTPException) as error:
                # Log missing pages at DEBUG level, since an incomplete archive can lack thousands.
                level = (
                    logging.DEBUG
                    if isinstance(error, FileNotFoundError)
                    else logging.WARNING
                )
                logger.log(
                    level, "attempt %d at %s failed: %s", attempt + 1, request, error
                )
        return None


def _is_at_or_after_part(part: int, n_parts: int) -> Column:
    """Return a filter for requests in this part or later, in a form that supports predicate pushdown."""
    return F.col("lot") >= math.ceil(part * N_HASH_BUCKETS / n_parts)


def _iter_adaptive_ranges(
    n_parts: int, target_seconds: float
) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges of parts, sized to take `target_seconds` at the previous range's throughput.

    Each range is at most twice as long as the previous one.
    """
    start, length = 0, 1
    while start < n_parts:
        started_at = time.monotonic()
        end = min(start + length, n_parts)
        yield start, end
        growth_factor = min(
            2, target_seconds / max(time.monotonic() - started_at, 1e-9)
        )
        start = end
        length = max(1, int(length * growth_factor))


def _plan_runs(stations: DataFrame, job: str, today: date) -> DataFrame:
    """Plan one run per group of adjacent station ids. The `run_id` is a hash of the run's parameters."""
    return (
        stations.groupBy(
            F.expr(f"station_id - pmod(station_id, {STATIONS_PER_REQUEST})")
        )
        .agg(
            F.expr(
                "array_join(sort_array(collect_set(station_id)), ',') as station_list"
            )
        )
        .selectExpr(f"'{job}' as job", "station_list", f"date'{today}' as run_day")
        .withColumn("run_id", F.xxhash64("job", "station_list", "run_day"))
    )
