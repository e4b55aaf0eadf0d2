"""Tests that incremental updates read and rewrite only the affected nodes' buckets. All input is synthetic."""

import pytest

from airledger.operators import reports
from airledger.plans import hourly, ingest, setup
from airledger.tables import HOURLY, HOURLY_TOTALS, NODES, PACKETS, READINGS, SENSORS
from tests.builders import (
    timestamp_at,
    message,
    make_node,
    make_packet,
    make_packet_body,
    make_reading,
    make_registration_body,
    make_sensor,
    table,
    tables,
    collect_tuples,
)

NODE_IDS = range(1, 25)


@pytest.fixture
def reported(store, monkeypatch):
    """Return a store with a refreshed hourly report and one reading per node on each of two days.

    One of node 2's packets also has a reading from node 3's sensor.
    """
    monkeypatch.setattr(setup, "NODES_PER_BUCKET", 4)
    packets = [
        make_packet(100 * day + n, n, timestamp_at(24 * day))
        for n in NODE_IDS
        for day in (0, 1)
    ]
    export = tables(
        nodes=[make_node(n) for n in NODE_IDS],
        sensors=[make_sensor(n, n) for n in NODE_IDS],
        packets=packets,
        readings=[make_reading(row["packet_id"], row["node_id"]) for row in packets]
        + [make_reading(2, 3)],
    )
    setup.import_tables(store, export, keep_orphans=True)
    hourly.refresh_hourly(store)
    assert store.n_buckets == 6
    return store


def count_rewritten_partitions(store, job, *messages):
    """Run a job, check the refreshed report against a full recompute, and count changed partitions per table."""
    base_version = store.version
    job(store, table("node_messages", messages))
    hourly.refresh_hourly(store)
    expected = reports.readings_hourly(
        *map(store.read, (READINGS, PACKETS, SENSORS, NODES))
    )
    assert collect_tuples(store.read(HOURLY).drop("event_date")) == collect_tuples(
        expected
    )
    return [
        len(store.changed_partitions(tbl, base_version))
        for tbl in (NODES, SENSORS, HOURLY_TOTALS, HOURLY)
    ]


def test_late_packet_or_label_update_rewrites_only_affected_buckets(reported):
    late_packet = message(
        1, "packet", make_packet_body("node-7", timestamp_at(0.5), S1_R2=5)
    )
    assert count_rewritten_partitions(
        reported, hourly.ingest_and_report, late_packet
    ) == [0, 0, 1, 1]
    description_update = message(
        2, "register", make_registration_body("node-8", description="cellar")
    )
    assert count_rewritten_partitions(
        reported, hourly.ingest_and_report, description_update
    ) == [1, 1, 2, 2]
    ingest_only_update = message(
        3, "register", make_registration_body("node-9", description=None)
    )
    assert count_rewritten_partitions(reported, ingest.ingest, ingest_only_update) == [
        1,
        1,
        2,
        2,
    ]
    cross_node_update = message(
        4, "register", make_registration_body("node-3", S1_ID="new element")
    )
    assert count_rewritten_partitions(
        reported, hourly.ingest_and_report, cross_node_update
    ) <= [1, 1, 3, 3]


def test_batch_loads_only_referenced_nodes(reported):
    bodies = [
        '{"node_id": "node-1", "node_id" :\n"node-2"}',
        r'{"node\u005fid": "node\u002d3"}',
        "{",
        None,
    ]
    messages = table(
        "node_messages",
        [message(seq, "packet", body) for seq, body in enumerate(bodies)],
    )
    _, registry = ingest.load_requests_and_registry(reported, messages)
    assert (
        collect_tuples(registry.nodes, "node_id")
        == collect_tuples(registry.sensors, "node_id")
        == [(1,), (2,), (3,)]
    )


def test_batch_without_node_names_rewrites_no_buckets(reported):
    assert count_rewritten_partitions(reported, hourly.ingest_and_report) == [
        0,
        0,
        0,
        0,
    ]
    assert count_rewritten_partitions(
        reported, ingest.ingest, message(1, "register", "{")
    ) == [0, 0, 0, 0]
