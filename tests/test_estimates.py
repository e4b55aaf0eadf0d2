"""Tests that sketch-based estimates stay within their stated error bounds."""

import random
from collections import Counter

import numpy as np
import pytest

from airledger.models.baselines import approx_resistance_quantiles
from airledger.operators import series, traffic
from tests.builders import (
    timestamp_at,
    message,
    make_packet_body,
    make_reading,
    collect_dicts,
    make_sensor,
    table,
    tables,
    collect_tuples,
)


@pytest.fixture(scope="module")
def values():
    """Return a heavy-tailed integer sample with many duplicates and zeros."""
    return np.random.default_rng(6).lognormal(3, 2, 30_000).astype(int)


def assert_quantiles(values, estimates, probabilities, error):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (
            (values < estimate).mean() - error
            <= probability
            <= (values <= estimate).mean() + error
        )


def test_pollutant_percentiles(values):
    rows = [
        (str(n), "O3", timestamp_at(), int(value))
        for n, value in enumerate([*values, -1])
    ]
    [(_, _, n_values, *estimates)] = collect_tuples(
        series.approx_pollutant_percentiles(table("measurements", rows))
    )
    assert n_values == len(values)
    assert_quantiles(values, estimates, [0.5, 0.9, 0.98], error=0.005)


def test_resistance_quantiles(values):
    readings = [
        make_reading(n, 1 + n % 2, int(value)) for n, value in enumerate(values)
    ] + [make_reading(0, 9)]
    inputs = tables(
        readings=readings,
        sensors=[
            make_sensor(1),
            make_sensor(2, active=None),
            make_sensor(3, description=""),
        ],
    )
    [(_, n_readings, *estimates)] = collect_tuples(
        approx_resistance_quantiles(**inputs)
    )
    assert n_readings == len(values)
    assert_quantiles(values, estimates, [0.05, 0.5, 0.95], error=0.01)


def test_distinct_nodes_and_samples():
    rng = random.Random(7)
    samples = []
    messages = [message(-1, "packet", "{}")]
    for seq in range(12_000):
        hour, name, millis = (
            rng.choice([0, 1, 30]),
            f"n{rng.randrange(3000)}",
            rng.randrange(3),
        )
        samples.append((hour, name, millis))
        body = make_packet_body(name, timestamp=rng.choice([millis, f"{millis}.0"]))
        messages.append(message(seq, "packet", body, received_at=timestamp_at(hour)))
    estimates = traffic.approx_reporting_nodes(table("node_messages", messages))
    periods = {("hour", timestamp_at(hour)): {hour} for hour in (0, 1, 30)}
    periods |= {
        ("day", timestamp_at(0)): {0, 1},
        ("day", timestamp_at(24)): {30},
        ("all", None): {0, 1, 30},
    }
    for row in collect_dicts(estimates):
        hours = periods.pop((row["grain"], row["period_start"]))
        distinct_samples = {sample[1:] for sample in samples if sample[0] in hours}
        assert row["n_samples"] == pytest.approx(len(distinct_samples), rel=0.05)
        assert row["n_nodes"] == pytest.approx(
            len({name for name, _ in distinct_samples}), rel=0.05
        )
    assert not periods


def test_finds_heavy_hitters_when_senders_exceed_sketch_capacity():
    counts = Counter({"flood": 20_000, "one percent": 600, "under half a percent": 299})
    senders = [
        *counts.elements(),
        *map(str, range(60_000 - counts.total())),
        *[None] * 30_000,
    ]
    random.Random(8).shuffle(senders)
    estimates = traffic.approx_heavy_senders(
        table("node_messages", [{"sender": name} for name in senders])
    )
    assert dict(collect_tuples(estimates)) == pytest.approx(
        {"flood": 20_000, "one percent": 600}, abs=300
    )
