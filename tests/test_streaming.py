"""Streams across restarts, replays, retried batches and late data. All input is made up."""

from functools import partial
from itertools import count

import pytest

from airledger import Store
from airledger.concurrency import run_concurrently
from airledger.plans.setup import import_tables
from airledger.session import REQUIRED_SETTINGS
from airledger.sources.envelopes import MESSAGE_FILES, OBSERVATION_FILES
from airledger.streaming import loaders, monitors, no2_matches
from airledger.streaming.run import Run, split_by_seq_range
from airledger.tables import (
    HOURLY,
    MEASUREMENTS,
    PACKETS,
    READINGS,
    REJECTED_FEED_ROWS,
    SENSORS,
)
from tests.builders import (
    timestamp_at,
    message,
    make_node,
    make_observation_page,
    make_packet,
    make_packet_body,
    make_pair,
    make_reading,
    make_registration_body,
    make_replacement_body,
    make_sensor,
    make_station,
    table,
    tables,
    collect_tuples,
)


@pytest.fixture
def deliver(store, tmp_path):
    """Run a job over batches of messages, restarting it for each.

    At the end it runs once more without its progress, which offers every batch to it again.
    """

    def run(job, *batches):
        folder = str(tmp_path / "messages")
        for batch in batches:
            MESSAGE_FILES.land(table("node_messages", batch), folder)
            job(
                Store(store.spark, store.root), folder, Run(f"{tmp_path}/progress")
            ).awaitTermination()
        job(store, folder, Run(f"{tmp_path}/lost-progress")).awaitTermination()

    return run


def sample(seq, ts, **keys):
    return message(seq, "packet", make_packet_body(ts=ts, **keys))


def test_the_report_takes_late_packets_and_merges_relabelled_sensors(store, deliver):
    stored = tables(
        nodes=[make_node(1)],
        sensors=[make_sensor(1, description="A")],
        packets=[make_packet(1, ts=timestamp_at(-500))],
        readings=[make_reading(1, r2=10), make_reading(9, r2=70)],
    )
    import_tables(store, stored, keep_orphans=True)
    deliver(
        loaders.stream_refresh_hourly,
        [
            message(1, "replace", make_replacement_body(S1_ID="B")),
            sample(2, timestamp_at(-500), S1_R2=40),
        ],
        [
            sample(2, timestamp_at(-500), S1_R2=40),
            message(3, "register", make_registration_body(description=None, S1_ID="A")),
            sample(4, timestamp_at(1), S1_R2=5),
        ],
    )
    assert collect_tuples(
        store.read(HOURLY), "ts", "node_description", "sensor_description", "heater_res"
    ) == [
        (timestamp_at(-500), None, "A", 25.0),
        (timestamp_at(1), None, "A", 5.0),
        (None, None, "A", 70.0),
    ]
    assert store.read(PACKETS).count() == 3


def test_a_late_packet_counts_but_does_not_displace_the_newest(store, deliver):
    newest = sample(1, timestamp_at(5), T=None, IAQ="12")
    deliver(
        monitors.stream_node_status,
        [newest, newest],
        [newest, sample(2, timestamp_at(1), T=9, IAQ=99)],
    )
    assert collect_tuples(store.read(monitors.NODE_STATUS)) == [
        ("node-1", 2, timestamp_at(seconds=2), timestamp_at(5), 1, None, 50.0, 12.0)
    ]


def test_a_sample_is_recognized_however_late_and_however_spelt(store, deliver):
    deliver(
        monitors.stream_drop_resent,
        [
            sample(1, timestamp_at(), timestamp=1000),
            sample(2, timestamp_at(), timestamp=1000, T=1),
        ],
        [
            sample(10**8, timestamp_at(), timestamp="1e3"),
            sample(10**8 + 1, timestamp_at(), timestamp=1000.25),
        ],
    )
    assert collect_tuples(store.read(monitors.SAMPLES), "seq") == [(1,), (10**8 + 1,)]


def test_sessions_span_batches_and_midnight_and_a_late_message_joins_two(
    store, deliver
):
    seqs = count(1)

    def pings(*seconds):
        return [
            message(next(seqs), None, None, received_at=timestamp_at(24, second))
            for second in seconds
        ]

    deliver(
        monitors.stream_sender_sessions,
        pings(-400, -100),
        pings(200, 500.000001, 2000, 2600),
        pings(2300) + [message(99, "packet", "", sender=None)],
    )
    assert collect_tuples(
        store.read(monitors.SENDER_SESSIONS),
        "session_start",
        "session_end",
        "n_messages",
    ) == [
        (timestamp_at(24, -400), timestamp_at(24, 200), 3),
        (timestamp_at(24, 500.000001), timestamp_at(24, 500.000001), 1),
        (timestamp_at(24, 2000), timestamp_at(24, 2600), 3),
    ]


def test_a_late_packet_undoes_the_alerts_of_its_windows(store, deliver):
    high = [sample(seq, timestamp_at(seconds=seq), IAQ=160) for seq in (1, 2, 3)]
    deliver(
        monitors.stream_iaq_alerts,
        high,
        [high[0], sample(4, timestamp_at(seconds=-1), IAQ=120)],
    )
    alerts = store.read(monitors.IAQ_ALERTS)
    assert collect_tuples(alerts, "window_start", "n_packets", "mean_iaq") == [
        (timestamp_at(), 3, 160.0)
    ]


def test_packets_meet_the_first_polled_value_whichever_comes_first(store, tmp_path):
    catalogs = tables(
        nodes=[make_node(1)],
        stations=[make_station(1)],
        datastreams=[(1, "station-1", "NO2")],
    )
    folders = str(tmp_path / "messages"), str(tmp_path / "pages")
    batches = [
        (
            [sample(1, timestamp_at(0.5))],
            [make_observation_page(1, make_pair(300, 7.5))],
        ),
        (
            [
                sample(1, timestamp_at(0.5)),
                sample(2, timestamp_at(299)),
                sample(3, timestamp_at(50)),
            ],
            [
                make_observation_page(
                    2, make_pair(1, 1.5), make_pair(1, 2), make_pair(300, 8)
                )
            ],
        ),
    ]
    for messages, pages in batches:
        MESSAGE_FILES.land(table("node_messages", messages), folders[0])
        OBSERVATION_FILES.land(table("observation_pages", pages), folders[1])
        run = Run(str(tmp_path / "progress"))
        no2_matches.stream_packets_with_no2(
            store, *folders, **catalogs, run=run
        ).awaitTermination()
    assert collect_tuples(store.read(no2_matches.PACKETS_WITH_NO2), "seq", "no2") == [
        (1, 1.5),
        (2, 7.5),
    ]


def test_a_running_poll_stream_survives_a_bad_response(store, tmp_path):
    folder = str(tmp_path / "pages")
    catalog = table("datastreams", [(1, "A", "O3")])
    run = Run(str(tmp_path / "progress"), every="100 milliseconds")
    pages = [
        make_observation_page(1, body="<html>"),
        make_observation_page(2, make_pair(1, 5)),
    ]
    query = loaders.stream_observations(store, folder, catalog, run)
    try:
        for page in [
            *pages,
            make_observation_page(3, make_pair(1, 6), make_pair(2, 7)),
        ]:
            OBSERVATION_FILES.land(table("observation_pages", [page]), folder)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(store.read(MEASUREMENTS), "ts", "value") == [
        (timestamp_at(1), 5),
        (timestamp_at(2), 7),
    ]
    assert collect_tuples(store.read(REJECTED_FEED_ROWS), "seq", "reason") == [
        (1, "bad_json")
    ]


def test_batches_run_with_the_settings_that_split_hot_keys(store, tmp_path):
    folder, seen = str(tmp_path / "messages"), []
    for seq in (1, 2):
        MESSAGE_FILES.land(
            table("node_messages", [sample(seq, timestamp_at())]).coalesce(1), folder
        )

    def note_settings(_, batch):
        seen.append(
            {key: batch.sparkSession.conf.get(key) for key in REQUIRED_SETTINGS}
        )

    stream = MESSAGE_FILES.stream(store.spark, folder)
    Run(str(tmp_path / "progress"), max_seqs=1).start(
        stream, store, note_settings
    ).awaitTermination()
    assert seen == [REQUIRED_SETTINGS] * 2


def test_a_backlog_is_cut_by_seq_and_loses_no_row():
    rows = [message(seq, None, None) for seq in (9, -3, 4, 4, 7, 100)] + [
        {"body": "no envelope"}
    ]
    steps = split_by_seq_range(table("node_messages", rows), max_seqs=2)
    assert [[seq for (seq,) in collect_tuples(step, "seq")] for step in steps] == [
        [-3, 4, 4, None],
        [7, 9],
        [100],
    ]


@pytest.mark.parametrize("max_seqs", [None, 2])
def test_a_delivery_of_unordered_files_gives_the_same_tables_under_any_limit(
    spark, tmp_path, max_seqs
):
    messages = [
        message(1, "register", make_registration_body(S1_ID="A")),
        sample(2, timestamp_at(0.5), S1_R2=10),
        message(3, "replace", make_replacement_body(S1_ID="B")),
        sample(4, timestamp_at(0.5), S1_R2=30),
    ]
    pages = [make_observation_page(seq, make_pair(1, seq)) for seq in (1, 2, 3, 4)]
    folders = str(tmp_path / "messages"), str(tmp_path / "pages")
    MESSAGE_FILES.land(
        table("node_messages", messages[::-1]).repartition(4), folders[0]
    )
    OBSERVATION_FILES.land(
        table("observation_pages", pages[::-1]).repartition(4), folders[1]
    )
    catalogs = tables(
        nodes=[make_node(1)],
        stations=[make_station(1)],
        datastreams=[(1, "station-1", "NO2")],
    )

    def result(job, *inputs):
        store = Store(spark, str(tmp_path / job.__name__))
        job(
            store, *inputs, Run(f"{store.root}-progress", max_seqs=max_seqs)
        ).awaitTermination()
        return store

    telemetry, hourly, samples, polls, matches = run_concurrently(
        spark,
        partial(result, loaders.stream_telemetry, folders[0]),
        partial(result, loaders.stream_refresh_hourly, folders[0]),
        partial(result, monitors.stream_drop_resent, folders[0]),
        partial(
            result, loaders.stream_observations, folders[1], catalogs["datastreams"]
        ),
        partial(
            result, no2_matches.stream_packets_with_no2, *folders, *catalogs.values()
        ),
    )
    readings = telemetry.read(READINGS).join(telemetry.read(SENSORS), "sensor_id")
    assert collect_tuples(readings, "description", "r2") == [("A", 10), ("B", 30)]
    assert collect_tuples(hourly.read(HOURLY), "sensor_description", "heater_res") == [
        ("A", 10),
        ("B", 30),
    ]
    assert collect_tuples(samples.read(monitors.SAMPLES), "seq") == [(2,)]
    assert collect_tuples(polls.read(MEASUREMENTS), "value", "seq") == [(1, 1)]
    assert collect_tuples(matches.read(no2_matches.PACKETS_WITH_NO2), "seq", "no2") == [
        (2, 1),
        (4, 1),
    ]


@pytest.mark.parametrize(("keep_seconds", "n_copies"), [(0, 1), (3600, 2)])
def test_a_stream_removes_its_own_old_copies_after_a_while(
    store, tmp_path, keep_seconds, n_copies
):
    MESSAGE_FILES.land(
        table("node_messages", [sample(1, timestamp_at()), sample(2, timestamp_at())]),
        f"{tmp_path}/in",
    )
    run = Run(f"{tmp_path}/progress", max_seqs=1, keep_seconds=keep_seconds)
    monitors.stream_node_status(store, f"{tmp_path}/in", run).awaitTermination()
    assert store.spark.read.parquet(f"{store.root}/node_status").count() == n_copies
    assert collect_tuples(store.read(monitors.NODE_STATUS), "n_packets") == [(2,)]
