"""Tests for the CLI, from importing data to running reports on the store."""

from datetime import date
from inspect import signature

import pytest

from airledger import Store
from airledger.cli import build_parser, main
from airledger.concurrency import run_concurrently
from airledger.reporting import REPORTS, run_report
from airledger.sources.envelopes import MESSAGE_FILES
from airledger.sources.export import RAW_TABLES
from tests.builders import timestamp_at, message, table


@pytest.fixture(scope="module")
def root(small_export, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    main(["init", store_dir, "--export", small_export.folder, "--keep-orphans"])
    return store_dir


def test_parser_converts_and_validates_arguments():
    args = build_parser().parse_args(["purge", "somewhere", "--before", "2024-03-26"])
    assert (args.store, args.before) == ("somewhere", timestamp_at())
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["stream", "no-such-job", "store", "messages", "--progress", "p"]
        )


def test_sql_command_resolves_tables_by_name(root, capsys):
    main(["sql", root, "select min(geog) from nodes join sensors using (node_id)"])
    assert "SRID=4326;POINT(" in capsys.readouterr().out


def test_report_reads_messages_from_landing_directory(root, tmp_path, capsys):
    MESSAGE_FILES.land(
        table("node_messages", [message(1, "packet", {"firmware": "2"})]), str(tmp_path)
    )
    main(["report", "message_key_profile", root, "--messages", str(tmp_path)])
    assert "firmware" in capsys.readouterr().out


def test_report_error_names_missing_input(root):
    with pytest.raises(ValueError, match="nearest_station needs stations"):
        main(["report", "nearest_station", root])


def test_reports_run_on_store_tables_without_leaking_extra_columns(
    spark, root, small_export
):
    store = Store(spark, root)
    inputs = {
        "stations": small_export["stations"],
        "first_day": timestamp_at().date(),
        "last_day": date(2024, 4, 3),
    }
    store_reports = [
        name
        for name in REPORTS
        if not set(RAW_TABLES) & set(signature(REPORTS[name]).parameters)
    ]

    def make_columns_task(name):
        return lambda: run_report(store, name, **inputs).toArrow().column_names

    for name, columns in zip(
        store_reports, run_concurrently(spark, *map(make_columns_task, store_reports))
    ):
        assert len(columns) == len(set(columns)), name
        assert not {"source", "geog", "opened_seq", "event_month", "seq"} & set(
            columns
        ), name
