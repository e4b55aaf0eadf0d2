"""Test queries on small synthetic exports against hand-computed rows. Both values and types must match."""

from datetime import date

import pytest

from airledger.queries.index import QUERIES
from airledger.sources.export import write_export
from tests.builders import (
    timestamp_at,
    make_bulletin,
    sort_tuples,
    message,
    make_node,
    make_observation_page,
    make_packet,
    make_packet_body,
    make_pair,
    make_reading,
    collect_dicts,
    make_registration_body,
    make_replacement_body,
    make_sensor,
    make_station,
    tables,
)

DAY = date(2024, 3, 26)
CATALOG = [(1, "A", "O3")]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that exports the given rows, runs a query on them and collects its rows in order."""

    def run_query(query_name, **rows_by_table):
        for table_name, df in tables(**rows_by_table).items():
            write_export(df, str(tmp_path), table_name)
        return [
            tuple(row.values())
            for row in collect_dicts(QUERIES[query_name](spark, str(tmp_path)))
        ]

    return run_query


def assert_rows_equal(actual, *expected):
    assert actual == [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert [list(map(type, row)) for row in actual] == [
        list(map(type, row)) for row in expected
    ]


def ambient(**values):
    return tuple(
        map(
            values.get,
            ["g", "h", "p", "t", "rh", "th", "cfg", "co2", "iaq", "voc", "iac_comp"],
        )
    )


def sample(seq, **fields):
    return message(seq, "packet", make_packet_body(**fields))


def test_readings_detail_sorts_by_time_and_keeps_orphan_readings(result):
    attrs = '{"T": 99, "RH": "40.5", "iaq": 7, "CO2": "err", "IAC_comp": 3}'
    expected_ambient = {"t": 20.0, "rh": 40.5, "iac_comp": 3.0}
    actual = result(
        "readings_detail",
        nodes=[make_node(1), make_node(2)],
        sensors=[make_sensor(1, node_id=2, active=False)],
        packets=[
            make_packet(1, 1, timestamp_at(5), t=20.0, attrs=attrs),
            make_packet(2, 9, timestamp_at(1)),
        ],
        readings=[make_reading(0, 1, 5), make_reading(1, 1, 6), make_reading(2, 8, 7)],
    )
    assert_rows_equal(
        actual,
        (None, None, None, None, timestamp_at(1), 100.0, 7, 3.0, *ambient()),
        (
            "node-1",
            "roof",
            "S1_ID",
            "ZnO_lot01",
            timestamp_at(5),
            100.0,
            6,
            3.0,
            *ambient(**expected_ambient),
        ),
        (None, None, "S1_ID", "ZnO_lot01", None, 100.0, 5, 3.0, *ambient()),
    )


def test_ingest_to_hourly_rounds_before_aggregating_and_splits_hour_only_on_label_change(
    result,
):
    messages = [
        sample(1, ts=timestamp_at(1, -0.5), S1_R2=10.5, IAQ=8),
        message(2, "replace", make_replacement_body(S1_ID="ZnO_lot01")),
        sample(3, ts=timestamp_at(1.5), S1_R2=20, IAQ="err"),
        message(4, "replace", make_replacement_body(S1_ID="new")),
        *[sample(5, ts=timestamp_at(0.5))] * 2,
        message(6, "register", make_registration_body(description=None)),
    ]
    weather = {"p": 990.0, "t": 20.0, "rh": 50.0}
    assert_rows_equal(
        result(
            "ingest_to_hourly",
            node_messages=messages,
            nodes=[make_node(1)],
            sensors=[make_sensor(1)],
        ),
        (
            "node-1",
            None,
            "S1_ID",
            "new",
            timestamp_at(0),
            100.5,
            1000.0,
            3.25,
            *ambient(**weather),
        ),
        (
            "node-1",
            None,
            "S1_ID",
            "ZnO_lot01",
            timestamp_at(1),
            100.5,
            15.5,
            3.25,
            *ambient(**weather, iaq=8.0),
        ),
    )


def test_combine_feeds_prefers_latest_backfill_then_earliest_fetch(result):
    lines = [
        "A,Ozono,2024-03-26,1,1,u",
        "A,Ozono,2024-03-26,2,n.d.,u",
        "A,O3,2024-03-26,24,3,u",
    ]
    pages = [
        make_observation_page(1, make_pair(2, 20), fetched_at=timestamp_at()),
        make_observation_page(2, make_pair(24, -2.5), fetched_at=timestamp_at(-1)),
        make_observation_page(3, make_pair(1, 10), make_pair(1, 11), job="backfill"),
        make_observation_page(4, make_pair(1, 99), job="other"),
    ]
    actual = result(
        "combine_feeds",
        bulletin_pages=[make_bulletin(5, *lines)],
        observation_pages=pages,
        datastreams=CATALOG,
    )
    assert_rows_equal(
        sort_tuples(actual),
        ("A", "O3", timestamp_at(1), 11, "backfill", 3),
        ("A", "O3", timestamp_at(2), -1, "bulletin", 2),
        ("A", "O3", timestamp_at(24), -3, "poll", 2),
    )


def test_find_orphans_checks_only_direct_parents(result):
    actual = result(
        "find_orphans",
        nodes=[make_node(1, active=False)],
        sensors=[make_sensor(1), make_sensor(2, node_id=7)],
        packets=[make_packet(1), make_packet(2, node_id=8)],
        readings=[make_reading(2, 2), make_reading(5, 6)],
    )
    assert_rows_equal(
        sort_tuples(actual),
        ("packets.node_id", 8, None, 2),
        ("readings.packet_id", None, 6, 5),
        ("readings.sensor_id", None, 6, 5),
        ("sensors.node_id", 7, 2, None),
    )


def test_find_duplicate_keys_counts_replays_once_and_matches_aliases_exactly(result):
    staged_rows = [(1, 1, 1, 1.0, 1, 1.0)] * 2 + [
        (2, None, 1, 1.0, 1, 1.0),
        (3, None, 1, 1.0, 1, 1.0),
    ]
    actual = result(
        "find_duplicate_keys",
        sensors=[
            make_sensor(1),
            make_sensor(2, active=None),
            make_sensor(3, name="s1_id"),
        ],
        readings=[make_reading(1, 1), make_reading(1, 2)],
        staged_readings=staged_rows,
        measurements=[
            ("A", name, timestamp_at(), 1) for name in ("O3", "Ozono", "ozono")
        ],
    )
    assert_rows_equal(
        sort_tuples(actual),
        ("measurements", None, None, None, None, "A", "O3", timestamp_at(), 2),
        ("readings", None, None, 1, 1, None, None, None, 2),
        ("sensors", 1, "S1_ID", None, None, None, None, None, 2),
    )


def test_active_sensor_status_breaks_timestamp_ties_by_packet_id(result):
    actual = result(
        "active_sensor_status",
        nodes=[make_node(1, active=False)],
        sensors=[
            make_sensor(1),
            make_sensor(2, node_id=9),
            make_sensor(3, active=None),
        ],
        packets=[
            make_packet(1, ts=timestamp_at(9)),
            make_packet(2, ts=timestamp_at(9)),
            make_packet(3, ts=timestamp_at(1)),
        ],
        readings=[make_reading(n, 1, r2=n) for n in (1, 2, 3, 4)],
    )
    assert_rows_equal(
        sort_tuples(actual),
        (1, "node-1", "S1_ID", "ZnO_lot01", 3, timestamp_at(9), 100.0, 2, 3.0),
        (2, None, "S1_ID", "ZnO_lot01", 0, None, None, None, None),
    )


def test_readings_rollup_averages_raw_readings_at_every_level(result):
    readings = [
        make_reading(1, 1, 10),
        make_reading(1, 2, 20),
        make_reading(2, 1, 60),
        make_reading(9, 1, 999),
    ]
    assert_rows_equal(
        sort_tuples(
            result(
                "readings_rollup",
                readings=readings,
                packets=[make_packet(1, 5), make_packet(2, 5)],
            )
        ),
        ("all", None, None, None, 3, 2, 100.0, 30.0, 3.0, 10, 60),
        ("day", DAY, None, None, 3, 2, 100.0, 30.0, 3.0, 10, 60),
        ("node_day", DAY, 5, None, 3, 2, 100.0, 30.0, 3.0, 10, 60),
        ("sensor_day", DAY, 5, 1, 2, 2, 100.0, 35.0, 3.0, 10, 60),
        ("sensor_day", DAY, 5, 2, 1, 1, 100.0, 20.0, 3.0, 20, 20),
    )


def test_node_hourly_wide_weights_packets_equally_and_ignores_out_of_range_slots(
    result,
):
    actual = result(
        "node_hourly_wide",
        packets=[
            make_packet(1, t=10.0),
            make_packet(2, attrs='{"T": 20}'),
            make_packet(3),
        ],
        sensors=[
            make_sensor(1),
            make_sensor(2, active=False),
            make_sensor(3, slot=8),
            make_sensor(4, slot=9),
        ],
        readings=[
            make_reading(1, 1, 10),
            make_reading(1, 3, 8),
            make_reading(1, 4, 9),
            make_reading(2, 2, 30),
            make_reading(2, 7),
        ],
    )
    assert_rows_equal(
        actual, (1, timestamp_at(), 3, None, 15.0, None, 20.0, *[None] * 6, 8.0)
    )


def test_unregistered_channels_are_reported_until_sensor_is_registered(result):
    messages = [
        sample(1, S2_R1=None, S01_Voltage=1, Sx_R1=1),
        *[sample(2, channels=(1, 2))] * 2,
        sample(3, channels=(2,)),
        message(4, "replace", make_replacement_body(S2_ID="new")),
        sample(5, channels=(1, 2)),
    ]
    actual = result(
        "unregistered_channels",
        node_messages=messages,
        nodes=[make_node(1)],
        sensors=[make_sensor(1)],
    )
    assert_rows_equal(
        sort_tuples(actual), ("node-1", "S01_ID", 1, 1, 1), ("node-1", "S2_ID", 2, 1, 2)
    )


def test_late_readings_are_measured_strictly_before_sensor_swap(result):
    messages = [
        message(10, "replace", make_replacement_body(S1_ID="second")),
        *(
            sample(11 + n, ts=timestamp_at(0, second))
            for n, second in enumerate([-500, 9.4, 9.5, 20])
        ),
        message(20, "replace", make_replacement_body(S1_ID="third")),
        sample(21, ts=timestamp_at(1)),
    ]
    actual = result(
        "late_readings_across_swaps",
        node_messages=messages,
        nodes=[make_node(1)],
        sensors=[make_sensor(1)],
    )
    assert_rows_equal(
        actual,
        (
            10,
            "S1_ID",
            "node-1",
            timestamp_at(0, 10),
            4,
            2,
            timestamp_at(0, -500),
            timestamp_at(0, 9),
        ),
    )


def test_message_key_profile_uses_last_value_of_duplicate_json_key(result):
    messages = [
        *[message(1, "packet", '{"a": "1", "a": 1}')] * 2,
        message(2, "packet", r'{"\u0061": 2.5}', sender=None),
        message(3, None, '{"a": "1", "A": null}'),
        message(4, "packet", '[{"a": 1}]'),
    ]
    assert_rows_equal(
        sort_tuples(result("message_key_profile", node_messages=messages)),
        ("packet", "a", "number", 2, 1, timestamp_at(0, 1), timestamp_at(0, 2)),
        (None, "A", "null", 1, 1, timestamp_at(0, 3), timestamp_at(0, 3)),
        (None, "a", "string", 1, 1, timestamp_at(0, 3), timestamp_at(0, 3)),
    )


def test_repair_missing_markers_uses_latest_non_negative_value(result):
    pages = [
        make_bulletin(1, "A,O3,2024-03-26,24,5,u", "A,O3,2024-03-26,2,7,u"),
        make_bulletin(
            2,
            "A,O3,2024-03-26,0,6.5,u",
            "A,O3,2024-03-26,0,-3,u",
            "A,O3,2024-03-26,1,n.d.,u",
        ),
    ]
    existing_rows = [
        ("A", "Ozono", timestamp_at(0), -1),
        ("A", "O3", timestamp_at(1), -1),
        ("A", "O3", timestamp_at(2), 4),
    ]
    actual = result(
        "repair_missing_markers", measurements=existing_rows, bulletin_pages=pages
    )
    assert_rows_equal(
        sort_tuples(actual),
        ("A", "O3", timestamp_at(1), -1, None),
        ("A", "Ozono", timestamp_at(0), 7, 2),
    )


def test_feed_disagreements_compares_latest_rounded_values(result):
    lines = [
        f"A,Ozono,2024-03-26,{cells},u"
        for cells in ("1,9", "1,1.4", "2,10", "3,n.d.", "24,1")
    ]
    actual = result(
        "feed_disagreements",
        bulletin_pages=[make_bulletin(1, *lines, "B,CO,2024-03-26,1,1,u")],
        observation_pages=[
            make_observation_page(
                1, make_pair(1, 0.5), make_pair(2, 14), make_pair(3, 1), make_pair(0, 1)
            )
        ],
        datastreams=CATALOG,
    )
    assert_rows_equal(
        sort_tuples(actual), ("A", "O3", 1, 2, 2, 1, 4), ("B", "CO", 1, 0, 0, 0, None)
    )


def test_latest_measurements_includes_missing_markers_in_ranking(result):
    hourly_rows = [
        ("A", "O3", timestamp_at(24 + hour), hour if hour < 11 else -1)
        for hour in range(12)
    ]
    edge_case_rows = [
        ("A", "CO", timestamp_at(hour), 1) for hour in (23, 24, 9 * 24)
    ] + [("B", "CO", timestamp_at(24), 1)]
    stations = [make_station(1, station="A"), make_station(2, station="A")]
    assert_rows_equal(
        sort_tuples(
            result(
                "latest_measurements",
                measurements=hourly_rows + edge_case_rows,
                stations=stations,
            )
        ),
        ("A", "CO", timestamp_at(24), 1, 1),
        *(
            ("A", "O3", timestamp_at(24 + hour), hour, 12 - hour)
            for hour in range(2, 11)
        ),
        ("A", "O3", timestamp_at(35), None, 1),
    )


def test_daily_pollutant_stats_assigns_midnight_to_previous_day(result):
    hourly_rows = [
        ("A", "O3", timestamp_at(hour), 20 if hour > 22 else 2) for hour in range(8, 25)
    ]
    edge_case_rows = [
        ("A", "Ozono", timestamp_at(7), 2),
        ("A", "Ozono", timestamp_at(8), 99),
        ("A", "O3", timestamp_at(1.5), 99),
    ]
    assert_rows_equal(
        sort_tuples(
            result(
                "daily_pollutant_stats",
                measurements=[
                    *hourly_rows,
                    *edge_case_rows,
                    ("A", "O3", timestamp_at(25), -1),
                ],
            )
        ),
        ("A", "O3", DAY, 18, 1, 4.0, 2, 20, timestamp_at(23), True),
        ("A", "O3", date(2024, 3, 27), 0, 1, None, None, None, None, False),
    )


def test_sensor_station_hourly_joins_measurements_on_hour_end(result):
    actual = result(
        "sensor_station_hourly",
        nodes=[make_node(1), make_node(2, lat=46.001)],
        stations=[make_station(2), make_station(1)],
        packets=[
            make_packet(1, t=10.0),
            make_packet(2, attrs='{"T": 20}'),
            make_packet(3, t=90.0),
            make_packet(4, 2),
        ],
        readings=[
            make_reading(1, 1, 10),
            make_reading(2, 1, 20),
            make_reading(3, 1, 0),
            make_reading(4, 2),
        ],
        measurements=[
            ("station-1", "NO2", timestamp_at(0), 1),
            ("station-1", "NO2", timestamp_at(1), 0),
            ("station-1", "O3", timestamp_at(1), -1),
            ("station-2", "CO", timestamp_at(1), 1),
        ],
    )
    assert_rows_equal(
        actual, (1, 1, timestamp_at(0), "NO2", "station-1", 0, 2, 15.0, 15.0, None)
    )


def test_element_sensitivity_excludes_constant_or_short_series_and_unknown_sensors(
    result,
):
    hours = range(12)
    rising = [2**hour for hour in hours]
    falling = [2 ** (12 - hour) for hour in hours]
    signals_by_sensor = {
        1: rising,
        2: falling,
        3: falling,
        4: [7] * 12,
        5: rising[:11],
        9: rising,
    }
    actual = result(
        "element_sensitivity",
        nodes=[make_node(1)],
        stations=[make_station(1)],
        sensors=[make_sensor(n, active=n != 3) for n in range(1, 6)],
        packets=[make_packet(hour, ts=timestamp_at(hour)) for hour in hours],
        readings=[
            make_reading(hour, n, r2)
            for n, signal in signals_by_sensor.items()
            for hour, r2 in enumerate(signal)
        ],
        measurements=[
            ("station-1", "NO2", timestamp_at(hour + 1), hour) for hour in hours
        ],
    )
    assert_rows_equal(actual, ("ZnO_lot01", "NO2", 3, 36, -1 / 3, -1.0, 1.0))
