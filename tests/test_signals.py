"""Test time series operators against plain Python references, using a skewed sensor key that spans all slices."""

import random
from itertools import groupby
from statistics import median

import pytest

from airledger.operators import signals
from tests.builders import (
    timestamp_at,
    make_packet,
    make_reading,
    make_sensor,
    table,
    tables,
    collect_tuples,
)


@pytest.fixture(scope="module")
def history():
    """Return ordered (packet_id, ts, r2) rows with duplicate timestamps, long gaps, constant runs, spikes and zeros."""
    rng = random.Random(3)
    hours = -500_000.0
    rows = []
    while len(rows) < 700:
        r2 = rng.choice([0, 100, 100, 110, 400, 9 * 10**18])
        for _ in range(rng.choice([1] * 20 + [2, 3, 9, 10, 11, 120])):
            hours += rng.choice([0, 0.01, 0.01, 0.01, 0.5, 3, 200] * 20 + [30_000])
            rows.append((len(rows), timestamp_at(hours), r2))
    return rows


@pytest.fixture(
    params=[1, 4, 150], ids=["unsliced", "long slices", "slices of a few rows"]
)
def stored(request, spark, history, as_if_large):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    unrelated_readings = [
        make_reading(-1),
        make_reading(0, sensor_id=0),
        make_reading(0, sensor_id=2),
    ]
    yield tables(
        readings=[make_reading(packet_id, r2=r2) for packet_id, _, r2 in history]
        + unrelated_readings,
        packets=[
            make_packet(packet_id, ts=ts) for packet_id, ts, _ in reversed(history)
        ],
    )
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_detects_stuck_runs(history, stored):
    runs = [list(run) for _, run in groupby(history, key=lambda row: row[2])]
    expected = [
        (1, *run[0][:2], *run[-1][1:], len(run)) for run in runs if len(run) >= 10
    ]
    assert collect_tuples(signals.stuck_sensor_runs(**stored)) == expected


def test_detects_spikes(history, stored):
    expected = []
    for packet_id, ts, r2 in history[3:-3]:
        rolling_median = median(
            row[2] for row in history[packet_id - 3 : packet_id + 4]
        )
        if rolling_median > 0 and (r2 > 3 * rolling_median or rolling_median > 3 * r2):
            expected.append(
                (
                    packet_id,
                    1,
                    ts,
                    r2,
                    rolling_median,
                    "up" if r2 > rolling_median else "down",
                )
            )
    assert len(expected) > 20
    assert collect_tuples(signals.reading_spikes(**stored)) == expected


def test_smoothing_matches_exponential_moving_average(history, stored):
    positive_rows = [row for row in history if row[2] > 0]
    (_, previous_ts, ewma), expected = positive_rows[0], {}
    for packet_id, ts, r2 in positive_rows:
        decay = 0.5 ** ((ts - previous_ts).total_seconds() / 3600)
        previous_ts = ts
        ewma = decay * ewma + (1 - decay) * r2
        expected[packet_id] = ewma
    smoothed_df = signals.smooth_sensor_signal(**stored).filter("sensor_id = 1")
    assert dict(collect_tuples(smoothed_df, "packet_id", "smoothed")) == pytest.approx(
        expected, rel=1e-9
    )


def test_drift_baseline_is_first_day_with_enough_readings(as_if_large):
    daily_values = [[5] * 9 + [0], list(range(1, 11)), [], [11] * 11]
    rows = [
        (day * 100 + n, day, r2)
        for day, values in enumerate(daily_values)
        for n, r2 in enumerate(values)
    ]
    inputs = tables(
        readings=[make_reading(packet_id, r2=r2) for packet_id, _, r2 in rows],
        packets=[
            make_packet(packet_id, ts=timestamp_at(24 * day))
            for packet_id, day, _ in rows
        ],
        sensors=[make_sensor(1)],
    )
    drift_df = signals.sensor_baseline_drift(**inputs)
    assert collect_tuples(
        drift_df, "days_since_first", "median_r2", "ratio_to_first"
    ) == [(0, 5.5, 1), (2, 11, 2)]


def test_sensor_pairs_require_same_label_and_different_slots():
    sensors = [
        make_sensor(1),
        make_sensor(2, slot=2),
        make_sensor(3, active=False),
        make_sensor(4, node_id=2, slot=4),
    ]
    sensors += [
        make_sensor(5, slot=5, description=""),
        make_sensor(6, slot=6, description=""),
    ]
    readings = [
        make_reading(n, sensor_id, r2=n * sensor_id)
        for n in range(11)
        for sensor_id in (1, 2, 4, 5, 6)
    ]
    readings += [make_reading(n, 3, r2=7) for n in range(11)]
    pairs_df = signals.twin_sensor_agreement(
        table("sensors", sensors), table("readings", readings)
    )
    assert collect_tuples(
        pairs_df, "sensor_a", "sensor_b", "n_packets", "round(correlation, 9)"
    ) == [
        (1, 2, 10, 1.0),
        (2, 3, 10, None),
    ]
