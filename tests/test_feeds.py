"""Tests for parsing and loading the official feeds. All pages, including corrupt ones, are synthetic."""

from datetime import UTC, datetime

import pytest

from airledger import Store
from airledger.operators import bulletins, observations
from airledger.plans import feeds
from airledger.plans.setup import import_tables
from airledger.sources.bulletin_files import land_bulletins, read_bulletins
from airledger.sources.envelopes import OBSERVATION_FILES
from airledger.tables import MEASUREMENTS, REJECTED_FEED_ROWS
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

EXPECTED_LINE_ERRORS = {
    '"Ca\' ""Nova"", est",NO2,2024-02-29,0,-2.5,': None,
    "A,NO2,2024-01-01,24,n.d.,u": None,
    'A,NO2,"2024-01-01","09","1",u': None,
    " ": "cell_count",
    "A,NO2,2024-01-01,1,1,5,u": "cell_count",
    '"",NO2,bad,1,1,u': "empty_name",
    "A,NO2,2023-02-29,1,1,u": "bad_date",
    "A,NO2,2024-1-01,1,1,u": "bad_date",
    "A,NO2,2024-01-01,25,1,u": "bad_hour",
    "A,NO2,2024-01-01,001,1,u": "bad_hour",
    "A,NO2,2024-01-01, 1,1,u": "bad_hour",
    'A,NO2,2024-01-01,1,"1,5",u': "bad_value",
    "A,NO2,2024-01-01,1,1.,u": "bad_value",
    "A,NO2,2024-01-01,1,1e3,u": "bad_value",
    "A,NO2,2024-01-01,1,1234567890123456,u": "bad_value",
}


def read_measurements(store, *columns):
    return collect_tuples(
        store.read(MEASUREMENTS), "pollutant", "ts", "value", *columns
    )


def test_parse_lines_reports_first_validation_error():
    lines = bulletins.parse_lines(
        table("bulletin_pages", [make_bulletin(1, "", *EXPECTED_LINE_ERRORS)])
    )
    assert collect_tuples(lines, "position", "reason") == list(
        enumerate(EXPECTED_LINE_ERRORS.values(), start=1)
    )
    assert collect_tuples(
        lines.filter("reason is null"), "position", "station", "number", "value", "unit"
    ) == [
        (1, 'Ca\' "Nova", est', -2.5, -3, None),
        (2, "A", None, -1, "u"),
        (3, "A", 1.0, 1, "u"),
    ]


def test_file_round_trip_preserves_page_headers_and_bytes(spark, tmp_path):
    reordered_header = 'Valore,"Ora",Data,Note,Inquinante,Stazione,Unità di misura'
    pages = [
        make_bulletin(
            1,
            "123456789012345.49999,1,2024-01-01,x,O3,Sant’Anna,µg",
            header=reordered_header,
        ),
        make_bulletin(
            2, body=CSV_HEADER.encode("cp1252") + b"\n\x81\x80,O3,2024-01-01,1,7,u\r"
        ),
        make_bulletin(3),
        make_bulletin(4, "A,O3,2024-01-01,1,7,u,1", header=CSV_HEADER + ",Ora"),
        make_bulletin(-5, body=None, run_id=-1),
    ]
    land_bulletins(table("bulletin_pages", pages), str(tmp_path))
    lines = bulletins.parse_lines(read_bulletins(spark, str(tmp_path)))
    assert collect_tuples(
        lines, "seq", "reason", "station", "unit", "if(reason is null, value, null)"
    ) == [
        (-5, "unreadable_page", None, None, None),
        (1, None, "Sant’Anna", "µg", 123456789012345),
        (2, None, "�€", "u\r", 7),
        (3, "no_lines", None, None, None),
        (4, "unreadable_page", None, None, None),
    ]


def test_clean_local_time_handles_dst_transitions_and_duplicate_hours():
    lines = [
        "2024-03-31,2,n.d.",
        "2024-03-31,2,1.5",
        "2024-03-31,3,2",
        "2023-10-29,2,3",
        "2023-10-29,24,4",
    ]
    page = make_bulletin(1, *(f"A,O3,{line},u" for line in lines))
    assert collect_tuples(
        bulletins.clean_local_time(table("bulletin_pages", [page])), "ts", "value"
    ) == [
        (datetime(2023, 10, 29, 0, tzinfo=UTC), 3.0),
        (datetime(2023, 10, 29, 23, tzinfo=UTC), 4.0),
        (datetime(2024, 3, 31, 1, tzinfo=UTC), 1.5),
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [("O3", timestamp_at(0), 0), ("O3", timestamp_at(1), -1)]),
        (
            {
                "conventions": bulletins.ParseOptions(True, drop_missing=True),
                "stop_at_gap": False,
            },
            [
                ("O3", timestamp_at(1), 7),
                ("O3", timestamp_at(2), 8),
                ("O3", timestamp_at(24), 0),
            ],
        ),
    ],
)
def test_backfill_respects_options(store, tmp_path, options, expected):
    pages = [
        make_bulletin(
            1,
            "A,O3,2024-03-26,24,0.4,u",
            "A,O3,2024-03-26,1,n.d.,u",
            "A,O3,2024-03-26,1,7,u",
        ),
        make_bulletin(2),
        make_bulletin(3, "A,O3,2024-03-26,2,8,u"),
    ]
    land_bulletins(table("bulletin_pages", pages), str(tmp_path / "pages"))
    feeds.backfill_bulletins(store, str(tmp_path / "pages"), **options)
    assert read_measurements(store) == expected


def test_parse_pairs_reports_first_validation_error_per_page_and_pair():
    interval = make_pair(1, 0)[0]
    cases = [
        (
            ["2024-03-26T01:00:00+01:00/2024-03-26T02:00:00+01:00", "-2.5", "extra"],
            None,
        ),
        ([interval], "bad_result"),
        ([interval, True], "bad_result"),
        ([interval, 1e15], "bad_result"),
        ([interval + "/", 1], "bad_interval"),
        ([interval.replace("03-26", "02-30"), None], "bad_interval"),
        ([interval.replace(".000", ".500"), 1], "bad_interval"),
        (interval, "bad_interval"),
        (None, "bad_interval"),
    ]
    pages = [
        make_observation_page(1, *(pair for pair, _ in cases)),
        make_observation_page(2, make_pair(1, 1), make_pair(2, 1), datastream_id=9),
        make_observation_page(3, body='{"value": []} trailing'),
        make_observation_page(4, body="null"),
        make_observation_page(5, body='{"value": [{}, {"dataArray": [[1, 2]]}]}'),
        make_observation_page(6, body='{"value": [{"dataArray": "[[1, 2]]"}]}'),
    ]
    catalog = table("datastreams", [(1, "A", "O3")])
    parsed = observations.parse_pairs_with_catalog(
        table("observation_pages", pages), catalog
    )
    assert [
        reason for _, _, reason in collect_tuples(parsed, "seq", "position", "reason")
    ] == [
        *(reason for _, reason in cases),
        *("unknown_datastream", "bad_json", "no_data", "no_data", "no_data"),
    ]
    assert collect_tuples(parsed.filter("reason is null"), "ts", "result", "value") == [
        (timestamp_at(1), -2.5, -3)
    ]


def test_duplicate_interval_counts_twice_toward_poll_limit():
    page = make_observation_page(
        1,
        make_pair(1, 1),
        make_pair(2, 2),
        make_pair(3, None),
        make_pair(2, 3),
        make_pair(1, 4),
    )
    pairs = observations.parse_pairs(table("observation_pages", [page])).filter(
        "reason is null"
    )
    assert collect_tuples(
        observations.get_latest_pairs_per_page(pairs, 3), "value"
    ) == [(1,), (2,), (3,)]


def test_exclusive_bounds_and_row_limit_exclude_observations():
    pairs = [make_pair(hour, 1) for hour in (5, 4, 3, 2, 1)]
    page = make_observation_page(
        1,
        *pairs,
        job="backfill",
        range_start=timestamp_at(0),
        range_end=timestamp_at(5),
    )
    classified = observations.observations_in_range(
        table("observation_pages", [page]), limit=2
    )
    outcomes = [
        outcome for _, outcome in collect_tuples(classified, "end_ts", "outcome")
    ]
    assert outcomes == ["outside", "kept", "kept", "over_limit", "outside"]


def test_revisions_are_numbered_across_partitions_of_skewed_hour(as_if_large):
    pages = [
        make_observation_page(seq, make_pair(1, seq // 3 % 2)) for seq in range(60)
    ]
    revisions = observations.observation_revisions(table("observation_pages", pages))
    assert collect_tuples(revisions, "revision_no", "seq") == [
        (revision_no, 3 * revision_no) for revision_no in range(1, 20)
    ]


def test_sync_resumes_after_interruption_and_is_idempotent(
    store, tmp_path, monkeypatch
):
    import_tables(
        store,
        tables(
            measurements=[
                ("A", "O3", timestamp_at(1), -1),
                ("A", "O3", timestamp_at(3), 30),
            ]
        ),
    )
    csv_pages = [
        make_bulletin(
            1, "A,Ozono,2024-03-26,1,11,u", "A,Ozono,2024-03-26,2,21,u", "malformed"
        ),
        make_bulletin(
            2,
            "A,CO,2024-03-19,0,1,u",
            "A,CO,2024-03-18,0,2,u",
            "B,CO,2024-03-26,0,3,u",
            job="refresh",
        ),
    ]
    json_pages = [
        make_observation_page(1, make_pair(3, 31), make_pair(3, 32), job="backfill"),
        make_observation_page(2, make_pair(3, 33), make_pair(4, 41), make_pair(4, 42)),
        make_observation_page(3, body="<html>"),
    ]
    catalogs = tables(
        stations=[make_station(1, station="A")], datastreams=[(1, "A", "O3")]
    )
    feed_input = feeds.FeedInput(
        str(tmp_path / "csv"), str(tmp_path / "json"), **catalogs
    )
    land_bulletins(table("bulletin_pages", csv_pages), feed_input.bulletin_folder)
    OBSERVATION_FILES.land(
        table("observation_pages", json_pages), feed_input.observation_folder
    )
    (tmp_path / "json" / "cut-off.jsonl").write_text('{"seq": 4, "fetch')

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feeds, "poll_observations", raise_interrupted)
        feeds.sync_measurements(store, feed_input)
    store = Store(store.spark, store.root)
    with monkeypatch.context() as patch:
        patch.setattr(feeds, "backfill_bulletins", raise_interrupted)
        feeds.sync_measurements(store, feed_input)
    expected = [
        ("CO", timestamp_at(-7 * 24), 1, "refresh_bulletins"),
        ("O3", timestamp_at(1), -1, "stored"),
        ("O3", timestamp_at(2), 21, "backfill_bulletins"),
        ("O3", timestamp_at(3), 32, "backfill_observations"),
        ("O3", timestamp_at(4), 41, "poll_observations"),
    ]
    assert read_measurements(store, "source") == expected
    expected_reasons = [
        ("bad_envelope",),
        ("bad_json",),
        ("cell_count",),
        ("name_collision",),
    ]
    assert collect_tuples(store.read(REJECTED_FEED_ROWS), "reason") == expected_reasons

    feeds.sync_measurements(store, feed_input)
    assert read_measurements(store, "source") == expected
    assert collect_tuples(store.read(REJECTED_FEED_ROWS), "reason") == expected_reasons


def test_normalized_row_is_not_reloaded_from_overlapping_page(store, tmp_path):
    for seq in (1, 2):
        land_bulletins(
            table("bulletin_pages", [make_bulletin(seq, "A,Ozono,2024-03-26,1,7,u")]),
            f"{tmp_path}/in",
        )
        feeds.backfill_bulletins(store, f"{tmp_path}/in", again=True)
        feeds.normalize_pollutants(store)
    assert read_measurements(store, "seq") == [("O3", timestamp_at(1), 7, 1)]
    assert store.is_empty(REJECTED_FEED_ROWS)


def test_backfill_is_incremental_and_earlier_empty_page_still_ends_run(store, tmp_path):
    folder = tmp_path / "pages"
    first_batch = [
        make_bulletin(1, "A,O3,2024-03-26,1,1,u"),
        make_bulletin(2),
        make_bulletin(9, job="odd_/é"),
    ]
    second_batch = [
        make_bulletin(3, "A,O3,2024-03-26,3,3,u"),
        make_bulletin(4, "A,O3,2024-03-26,4,4,u", run_id=2),
    ]
    land_bulletins(table("bulletin_pages", first_batch), str(folder))
    landed_pages = collect_tuples(
        read_bulletins(store.spark, str(folder)), "seq", "job", "body"
    )
    assert landed_pages == [
        (page["seq"], page["job"], page["body"]) for page in first_batch
    ]
    feeds.backfill_bulletins(store, str(folder))
    for page in folder.glob("*/*.csv"):
        page.write_bytes(b"would be quarantined if it were read again")
    land_bulletins(table("bulletin_pages", second_batch), str(folder))
    feeds.backfill_bulletins(store, str(folder))
    assert sum(path.is_dir() for path in folder.rglob("*")) == 2
    assert read_measurements(store) == [
        ("O3", timestamp_at(1), 1),
        ("O3", timestamp_at(4), 4),
    ]
    assert store.is_empty(REJECTED_FEED_ROWS)
