"""Test edge cases in telemetry reports and official time series statistics."""

from datetime import date

from airledger.operators import node_health, reports, series, traffic
from tests.builders import (
    timestamp_at,
    message,
    make_node,
    make_packet,
    make_packet_body,
    make_reading,
    collect_dicts,
    make_registration_body,
    make_sensor,
    table,
    tables,
    collect_tuples,
)


def make_hourly_measurements(pollutant, values_by_hour):
    return [
        ("A", pollutant, timestamp_at(hour), value)
        for hour, value in values_by_hour.items()
    ]


def test_hourly_means_weight_by_readings_skip_non_numeric_values_and_sort_nulls_last():
    inputs = tables(
        nodes=[make_node(1)],
        sensors=[make_sensor(1), make_sensor(2, active=None)],
        packets=[
            make_packet(
                1,
                ts=timestamp_at(1),
                attrs='{"VOC": 9, "VOC": "1", "T": 10, "G": true, "co2": 5}',
            ),
            make_packet(
                2,
                ts=timestamp_at(1.9),
                t=40.0,
                attrs='{"VOC": 4, "T": 99, "G": 1e15, "H": " 1"}',
            ),
            make_packet(
                3, ts=timestamp_at(0), attrs='{"VOC": 1} made-up trailing text'
            ),
        ],
        readings=[
            make_reading(9),
            make_reading(1, 1),
            make_reading(1, 2),
            make_reading(2, 1),
            make_reading(3, 1),
        ],
    )
    report_df = reports.readings_hourly(**inputs).select(
        "ts", "voc", "t", "g", "h", "co2"
    )
    assert [tuple(row.values()) for row in collect_dicts(report_df)] == [
        (timestamp_at(0), None, None, None, None, None),
        (timestamp_at(1), 2.0, 20.0, None, None, None),
        (None, None, None, None, None, None),
    ]


def test_outage_must_exceed_one_hour_and_may_span_years():
    timestamps = [
        timestamp_at(-500_000, 0.5),
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(1),
        timestamp_at(2, 0.5),
    ]
    outages_df = node_health.node_outages(
        table("packets", [make_packet(n, ts=ts) for n, ts in enumerate(timestamps)])
    )
    assert collect_tuples(outages_df, "gap_seconds", "missed_packets") == [
        (3600, 359),
        (1_799_999_999, 179_999_998),
    ]


def test_delays_round_down_and_out_of_order_check_uses_all_earlier_packets(as_if_large):
    event_seconds = [9, 1, 2, 9, 10.5]
    packets = [
        make_packet(
            n, ts=timestamp_at(seconds=second), insert_ts=timestamp_at(seconds=10)
        )
        for n, second in enumerate(event_seconds)
    ]
    assert collect_tuples(node_health.packet_lateness(table("packets", packets))) == [
        (1, 5, 1, 9, 9, 1, 2)
    ]


def test_coverage_ignores_duplicates_and_includes_days_without_packets():
    packets = [
        make_packet(n, ts=timestamp_at(seconds=second))
        for n, second in enumerate([-1, 0, 0, 9.9, 10, 86_399])
    ]
    coverage_df = node_health.node_daily_coverage(
        table("nodes", [make_node(1)]),
        table("packets", packets),
        date(2024, 3, 26),
        date(2024, 3, 27),
    )
    daily_counts = collect_tuples(
        coverage_df, "day(event_date)", "n_packets", "n_ticks", "n_hours"
    )
    assert daily_counts == [(26, 5, 3, 2), (27, 0, 0, 0)]


def test_gaps_span_months_and_count_only_sentinels_within_the_gap():
    values = {-1: -1, 0: 5, 1: 5, 2: -1, 2.5: -1, 3.5: 9, 900: -7, 2000: 5, 2005: -1}
    gaps_df = series.measurement_gaps(
        table("measurements", make_hourly_measurements("O3", values))
    )
    assert collect_tuples(gaps_df) == [
        ("A", "O3", timestamp_at(2), timestamp_at(1999), 1998, 2)
    ]


def test_fills_only_short_gaps_including_across_month_boundary():
    filled_df = series.fill_short_gaps(
        table(
            "measurements",
            make_hourly_measurements("O3", {142: 0, 144: -1, 146: 2, 151: 9}),
        )
    )
    interpolated = collect_tuples(filled_df.filter("is_filled"), "ts", "value")
    assert interpolated == [
        (timestamp_at(143), 0.5),
        (timestamp_at(144), 1.0),
        (timestamp_at(145), 1.5),
    ]


def test_incomplete_day_ends_exceedance_run():
    days = [(24, 60), (18, 70), (17, 99), (24, 51), (24, 50)]
    values = {
        24 * day + hour: value
        for day, (n_hours, value) in enumerate(days)
        for hour in range(25 - n_hours, 25)
    }
    report_df = series.pm10_exceedance_days(
        table("measurements", make_hourly_measurements("PM10", values))
    )
    assert collect_tuples(report_df) == [("A", 2024, 4, 3, 70.0, 2)]


def test_ozone_means_require_six_hours_and_fall_back_to_italian_alias_on_sentinel():
    rows = make_hourly_measurements(
        "O3", {1: 6, 2: 6, 3: 6, 4: 6, 5: 6, 6: -1}
    ) + make_hourly_measurements("Ozono", {5: 99, 6: 12})
    report_df = series.ozone_8h_daily_max(table("measurements", rows))
    assert collect_tuples(report_df, "n_means", "max_mean", "max_end_ts") == [
        (3, 7.0, timestamp_at(6))
    ]


def test_returning_to_previous_location_starts_new_history_record(as_if_large):
    latitudes = [46, 47, 47.00001, 95, 46, 46, 47, 48]
    messages = [
        message(10 * n, "register", make_registration_body(lat=lat))
        for n, lat in enumerate(latitudes)
    ]
    messages += [
        message(seq, "packet", make_packet_body()) for seq in (-1, 5, 35, 35, 99)
    ]
    history_df = traffic.build_node_location_history(
        **tables(node_messages=messages, nodes=[make_node(1)])
    )
    assert collect_tuples(
        history_df, "stay_no", "int(lat)", "from_seq", "to_seq", "n_packets"
    ) == [
        (1, 46, None, 10, 2),
        (2, 47, 10, 40, 1),
        (3, 46, 40, 60, 0),
        (4, 47, 60, 70, 0),
        (5, 48, 70, None, 1),
    ]
