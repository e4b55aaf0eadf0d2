"""Tests for downloading pages through a fetcher. The feeds are fakes and do not use the network."""

import json
from datetime import UTC, date, datetime, timedelta
from urllib.parse import parse_qs, urlsplit

from airledger.plans import feeds
from airledger.queries.feeds import fetch_feed_pages
from airledger.sources.bulletin_files import read_bulletins
from airledger.sources.envelopes import OBSERVATION_FILES
from airledger.sources.export import write_export
from airledger.sources.feed_requests import ObservationRequest, UrlFetcher
from airledger.sources.fetching import Downloader
from airledger.tables import MEASUREMENTS, OBSERVATION_FETCHES
from tests.builders import (
    CSV_HEADER,
    timestamp_at,
    make_bulletin,
    make_observation_page,
    make_pair,
    make_station,
    table,
    tables,
    collect_tuples,
)

TODAY = date(2024, 3, 26)


def make_csv_feed(failing_day=None):
    """Return a fake fetcher whose latest three pages have one row each and whose older pages are empty."""

    def fetch(request):
        if request.date_to == failing_day and request.station_list == "1,2":
            raise ConnectionError("made-up outage")
        has_data = (TODAY - request.date_to).days < 270
        line = (
            f'\n"{request.station_list}",O3,{request.date_to},1,5,µg'
            if has_data
            else ""
        )
        return (CSV_HEADER + line).encode("cp1252")

    return fetch


def test_bulletin_history_stops_at_first_empty_page_and_resumes_after_failure(
    store, tmp_path
):
    stations = table("stations", [make_station(2), make_station(1), make_station(9)])
    folder = str(tmp_path / "pages")
    failing_downloader = Downloader(
        make_csv_feed(TODAY - timedelta(90)), folder, parts=2, retry_seconds=0
    )
    assert failing_downloader.bulletin_history(stations, TODAY) == 1
    assert read_bulletins(store.spark, folder).count() == 1 + 4
    for _ in range(2):
        assert (
            Downloader(make_csv_feed(), folder).bulletin_history(stations, TODAY) == 0
        )
    seqs = collect_tuples(read_bulletins(store.spark, folder), "seq")
    assert len(seqs) == len(set(seqs)) == 4 + 4

    feeds.backfill_bulletins(store, folder)
    assert collect_tuples(store.read(MEASUREMENTS).groupBy("station").count()) == [
        ("1,2", 3),
        ("9", 3),
    ]


def test_bulletin_history_stops_at_start_date(spark, tmp_path):
    downloader = Downloader(make_csv_feed(), str(tmp_path))
    downloader.bulletin_history(
        table("stations", [make_station(1)]), TODAY, TODAY - timedelta(90)
    )
    assert read_bulletins(spark, str(tmp_path)).count() == 2


def test_backfill_fetches_only_missing_years_and_poll_always_fetches(spark, tmp_path):
    datastreams = table("datastreams", [(1, "A", "O3"), (2, "A", "CO")])
    downloader = Downloader(
        lambda request: f'"è {request.range_start}"'.encode(), str(tmp_path)
    )
    downloader.observation_history(datastreams, last_year=2019)
    downloader.observation_history(datastreams, last_year=2020)
    downloader.newest_observations(datastreams)
    pages = OBSERVATION_FILES.read(spark, str(tmp_path)).filter("datastream_id = 2")
    assert [row[1:] for row in collect_tuples(pages, "seq", "job", "body")] == [
        ("backfill", '"è 2019-01-01 00:00:00+00:00"'),
        ("backfill", '"è 2018-01-01 00:00:00+00:00"'),
        ("backfill", '"è 2020-01-01 00:00:00+00:00"'),
        ("poll", '"è None"'),
    ]


def test_failed_year_does_not_block_other_years(spark, tmp_path):
    def fetch(request):
        if request.range_start.year == 2019:
            raise TimeoutError("made-up outage")
        return b"{}"

    downloader = Downloader(fetch, str(tmp_path), attempts=1)
    assert (
        downloader.observation_history(
            table("datastreams", [(1, "A", "O3")]), last_year=2020
        )
        == 1
    )
    assert collect_tuples(
        OBSERVATION_FILES.read(spark, str(tmp_path)), "year(range_start)"
    ) == [(2018,), (2020,)]


def test_url_fetcher_requests_last_week_relative_to_base_url(spark, tmp_path):
    response_file = tmp_path / "feed" / "2024-03-19,2024-03-26" / "1,2"
    response_file.parent.mkdir(parents=True)
    response_file.write_bytes(CSV_HEADER.encode("cp1252"))
    downloader = Downloader(
        UrlFetcher((tmp_path / "feed").as_uri()), str(tmp_path / "pages")
    )
    assert (
        downloader.recent_bulletins(
            table("stations", [make_station(1), make_station(2)]), TODAY
        )
        == 0
    )
    landed_pages = read_bulletins(spark, downloader.folder)
    assert collect_tuples(landed_pages, "job", "body") == [
        ("refresh", response_file.read_bytes())
    ]


def test_yearly_request_uses_inclusive_bounds():
    year_bounds = datetime(2020, 1, 1, tzinfo=UTC), datetime(2021, 1, 1, tzinfo=UTC)
    url = urlsplit(ObservationRequest(7, *year_bounds).path())
    assert url.path == "Datastreams(7)/Observations"
    assert parse_qs(url.query)["$filter"] == [
        "phenomenonTime ge 2020-01-01T00:00:00+00:00 and phenomenonTime le 2021-01-01T00:00:00+00:00"
    ]


def make_json_feed(pairs, failing_skip=None):
    """Return a fake fetcher that serves `pairs` for 2024 only, in linked pages of 10,000."""

    def fetch(request):
        skip = int(parse_qs(urlsplit(request.path()).query).get("$skip", [0])[0])
        remaining = pairs[skip:] if request.range_start.year == 2024 else []
        if remaining and skip == failing_skip:
            return b"<html>Bad gateway</html>"
        next_link = (
            {"@iot.nextLink": f"https://example.org/x?$skip={skip + 10_000}"}
            if remaining[10_000:]
            else {}
        )
        return json.dumps(
            {"value": [{"dataArray": remaining[:10_000]}]} | next_link
        ).encode()

    return fetch


def test_paginated_year_lands_atomically_and_refetch_applies_revisions(store, tmp_path):
    catalog = table("datastreams", [(1, "A", "O3")])
    pairs = [make_pair(hour, 5) for hour in range(10_050)]

    def refetch(fetcher, hours):
        downloader = Downloader(fetcher, str(tmp_path / "pages"), attempts=1)
        n_failed = feeds.refetch_observation_history(
            store, downloader, catalog, timestamp_at(hours)
        )
        outcomes = store.read(
            OBSERVATION_FETCHES, [str(timestamp_at(hours).date())]
        ).filter("range_year >= 2023")
        return n_failed, collect_tuples(
            outcomes, "status", "n_pairs", "n_added", "n_changed", "n_unchanged"
        )

    no_data = ("no_data", 0, 0, 0, 0)
    assert refetch(make_json_feed(pairs, failing_skip=10_000), 0) == (
        1,
        [("failed", 0, 0, 0, 0), no_data],
    )
    assert refetch(make_json_feed(pairs), 0) == (
        0,
        [("has_data", 10_050, 10_050, 0, 0), no_data],
    )
    revised_feed = make_json_feed([*pairs, make_pair(3, 6), make_pair(-1, 5)])
    assert refetch(revised_feed, 24) == (
        0,
        [("has_data", 10_052, 1, 1, 10_049), no_data],
    )
    assert collect_tuples(store.read(MEASUREMENTS).groupBy("value").count()) == [
        (5, 10_050),
        (6, 1),
    ]


def test_refetches_current_year_by_default_and_past_years_on_request(spark, tmp_path):
    started_at = datetime.now(UTC)
    catalog = table("datastreams", [(1, "A", "O3")])

    def fetch_and_count_pages(**options):
        downloader = Downloader(make_json_feed([]), str(tmp_path))
        downloader.observation_history(
            catalog, started_at.year, started_at.year - 1, **options
        )
        landed_pages = OBSERVATION_FILES.read(spark, str(tmp_path))
        return [
            n_pages
            for _, n_pages in collect_tuples(
                landed_pages.groupBy("range_start").count()
            )
        ]

    assert fetch_and_count_pages() == fetch_and_count_pages(began=started_at) == [1, 1]
    assert fetch_and_count_pages() == [1, 2]
    assert fetch_and_count_pages(refetch=True) == [2, 3]


def test_pagination_cycle_fails_request(tmp_path):
    downloader = Downloader(
        lambda request: b'{"@iot.nextLink": "?$skip=1"}', str(tmp_path)
    )
    assert (
        downloader.observation_history(
            table("datastreams", [(1, "A", "O3")]), last_year=2018
        )
        == 1
    )


def test_interrupted_archive_download_resumes_and_lands_each_page_once(spark, tmp_path):
    def make_window_page(run_id, window_index, *lines, **overrides):
        dates = {
            "date_from": TODAY - timedelta(90 * window_index + 90),
            "date_to": TODAY - timedelta(90 * window_index),
        }
        request = {"run_id": run_id, "station_list": str(run_id)} | dates
        return make_bulletin(10 * run_id + window_index, *lines, **request | overrides)

    def make_year_page(seq, datastream_id, *pairs, **overrides):
        request = {
            "job": "backfill",
            "datastream_id": datastream_id,
            "range_start": timestamp_at(),
        }
        return make_observation_page(seq, *pairs, **request | overrides)

    archive = tables(
        bulletin_pages=[
            make_window_page(1, 0, "a", "b"),
            make_window_page(1, 1),
            make_window_page(1, 2, "c"),
        ]
        + [
            make_window_page(2, 0, "d"),
            make_window_page(2, 1, header="<html>"),
            make_window_page(2, 2, "e"),
        ],
        observation_pages=[
            make_year_page(n, n, *[make_pair(1, 1)] * n) for n in range(6)
        ]
        + [
            make_year_page(10, 1, body="<html>"),
            make_year_page(11, 2, make_pair(1, 1)),
        ],
        datastreams=[(n, "A", "O3") for n in range(5)],
    )
    for name, df in archive.items():
        write_export(df, str(tmp_path), name)
    assert collect_tuples(
        fetch_feed_pages(spark, str(tmp_path)), "feed", "source_id", "n_entries"
    ) == [
        *(("bulletins", *page) for page in [(1, 0), (1, 2), (2, 1)]),
        *(("observations", *page) for page in [(0, 0), (2, 1), (3, 3), (4, 4)]),
    ]


def test_fast_partitions_are_batched_and_each_request_is_sent_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airledger.sources.fetching.REQUESTS_PER_PART", 1)
    datastreams = table("datastreams", [(n, "A", "O3") for n in range(15)])
    downloader = Downloader(lambda request: b"{}", str(tmp_path), connections=1)
    assert downloader.observation_history(datastreams, last_year=2018) == 0
    assert collect_tuples(
        OBSERVATION_FILES.read(spark, str(tmp_path)), "datastream_id"
    ) == [(n,) for n in range(15)]
    assert len(list(tmp_path.glob("delivery-*"))) == 4
