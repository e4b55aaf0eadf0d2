"""Tests for corrections, deletions and ID renumbering, and for refreshing the hourly report afterwards."""

import pytest

from airledger import Store
from airledger.operators import reports
from airledger.plans import maintenance
from airledger.plans.hourly import refresh_hourly
from airledger.plans.setup import import_tables, get_highest_ids
from airledger.tables import (
    HOURLY,
    NODES,
    PACKETS,
    READINGS,
    REJECTED_STAGED_READINGS,
    SENSORS,
)
from tests.builders import (
    timestamp_at,
    make_df,
    make_node,
    make_packet,
    make_reading,
    make_sensor,
    table,
    tables,
    collect_tuples,
)


@pytest.fixture
def filled(store):
    """Populate the store: packet 20 duplicates 10, packet 30 is a day later, and node, sensor and packet 99 are missing."""
    export = tables(
        nodes=[make_node(5), make_node(7, active=False)],
        sensors=[
            make_sensor(11, 5),
            make_sensor(12, 7),
            make_sensor(13, 5, active=None),
            make_sensor(14, 99),
        ],
        packets=[
            make_packet(10, 5),
            make_packet(20, 5),
            make_packet(30, 5, timestamp_at(24)),
            make_packet(40, 7, timestamp_at(48)),
        ],
        readings=[
            make_reading(*key)
            for key in [(10, 11), (20, 11), (30, 11), (30, 12), (30, 13), (40, 11)]
        ]
        + [make_reading(99, 12), make_reading(99, 99)],
    )
    import_tables(store, export, keep_orphans=True)
    return store


def keys(store):
    return collect_tuples(store.read(READINGS), "packet_id", "sensor_id")


def test_upsert_keeps_latest_valid_staged_row_and_is_idempotent(filled):
    staged = table(
        "staged_readings",
        [(1, 30, 11, 1.0, 1, 1.0), (2, 30, 11, 2.0, 2, 2.0), (3, 30, 11, None, 3, 3.0)]
        * 2
        + [(4, 30, 14, 4.0, 4, 4.0), (5, 99, None, 5.0, 5, 5.0)],
    )
    merged = maintenance.upsert_readings(filled, staged)
    assert collect_tuples(merged) == [(30, 11, 2, "updated"), (30, 14, 4, "inserted")]
    maintenance.upsert_readings(filled, staged)
    assert filled.changed_partitions(READINGS, since=1) == {"2024-03-27"}
    stored = collect_tuples(
        filled.read(READINGS).filter("packet_id = 30"), "sensor_id", "r2"
    )
    assert stored == [(11, 2), (12, 1000), (13, 1000), (14, 4)]
    rejected = collect_tuples(filled.read(REJECTED_STAGED_READINGS), "seq", "faults")
    assert rejected == [(3, "null_r1"), (5, "null_sensor_id,unknown_packet")]


def test_delete_nodes_cascades_and_keeps_unrelated_orphans(filled):
    for _ in range(2):
        maintenance.delete_nodes(filled)
    assert keys(filled) == [(10, 11), (20, 11), (30, 11), (30, 13), (99, 99)]
    assert collect_tuples(filled.read(SENSORS), "sensor_id") == [(11,), (13,), (14,)]


def test_purge_drops_whole_date_partitions(filled):
    for _ in range(2):
        maintenance.purge_telemetry(filled, before=timestamp_at(24))
    assert keys(filled) == [(30, 11), (30, 12), (40, 11), (99, 12), (99, 99)]
    assert "2024-03-26" not in filled.partitions(PACKETS) | filled.partitions(READINGS)


def test_purge_removes_rows_from_views_and_parquet_files(filled):
    filled.register_views()
    maintenance.purge_telemetry(filled, before=timestamp_at(24))
    for table_def, n_rows in (SENSORS, 3), (PACKETS, 2), (READINGS, 5):
        assert filled.spark.sql(f"select * from {table_def.name}").count() == n_rows
        assert (
            filled.spark.read.parquet(f"{filled.root}/{table_def.name}").count()
            == n_rows
        )


def test_purge_lists_files_from_earlier_runs_without_deleting_them(filled):
    reopened_store = Store(filled.spark, filled.root)
    maintenance.purge_telemetry(reopened_store, before=timestamp_at(24))
    assert reopened_store.read(PACKETS).count() == 2
    assert any(
        "/packets/" in path and "2024-03-26" in path
        for path in reopened_store.unused_folders()
    )


def test_purge_supports_intraday_cutoff(filled):
    maintenance.purge_telemetry(filled, before=timestamp_at(24, seconds=1))
    assert keys(filled) == [(40, 11), (99, 12), (99, 99)]
    assert collect_tuples(filled.read(PACKETS), "packet_id") == [(40,)]


def test_deduplication_keeps_first_packet(filled):
    deduplicated = maintenance.drop_resent_packets(filled)
    assert collect_tuples(
        deduplicated, "packet_id", "n_copies", "n_readings_dropped"
    ) == [(10, 2, 1), (30, 1, 0), (40, 1, 0)]
    assert collect_tuples(filled.read(PACKETS), "packet_id") == [(10,), (30,), (40,)]
    assert (20, 11) not in keys(filled)


def test_renumber_ids_preserves_references_and_nulls_orphaned_foreign_keys(filled):
    maintenance.renumber_ids(filled)
    assert keys(filled) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 2),
        (3, 3),
        (4, 1),
        (None, 2),
        (None, None),
    ]
    assert collect_tuples(filled.read(SENSORS), "sensor_id", "node_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, None),
    ]


def test_change_ids_cascades_to_child_tables_and_rejects_existing_id(filled):
    schema = "node_id bigint, new_node_id bigint"
    with pytest.raises(ValueError, match="new_node_id 7"):
        maintenance.change_ids(filled, NODES, make_df(schema, [(5, 7)]))
    maintenance.change_ids(filled, NODES, make_df(schema, [(5, 500)]))
    assert collect_tuples(filled.read(PACKETS), "node_id") == [
        (7,),
        (500,),
        (500,),
        (500,),
    ]
    assert get_highest_ids(filled) == {"node_id": 500, "sensor_id": 99, "packet_id": 99}


def test_refresh_hourly_reflects_deletions(filled):
    def refresh_and_assert_up_to_date():
        refresh_hourly(filled)
        recomputed = reports.readings_hourly(
            *map(filled.read, (READINGS, PACKETS, SENSORS, NODES))
        )
        assert collect_tuples(filled.read(HOURLY).drop("event_date")) == collect_tuples(
            recomputed
        )

    refresh_and_assert_up_to_date()
    version_after_refresh = filled.version
    maintenance.delete_packets(filled, "packet_id = 40")
    refresh_and_assert_up_to_date()
    assert filled.changed_partitions(HOURLY, since=version_after_refresh) == {
        "2024-03-28/0"
    }
    maintenance.delete_sensors(filled, "sensor_id = 12")
    refresh_and_assert_up_to_date()


def test_clock_repair_is_idempotent_and_keeps_readings_partitioned_with_packets(store):
    hours_per_month = 30 * 24
    packets = [
        make_packet(1, 1, timestamp_at(0, 50), insert_ts=timestamp_at(0, -9.5)),
        make_packet(2, 1, timestamp_at(5), insert_ts=timestamp_at(9)),
        make_packet(3, 1, timestamp_at(-470_000), insert_ts=timestamp_at(24)),
        make_packet(4, 2, timestamp_at(-hours_per_month), insert_ts=timestamp_at()),
        make_packet(5, 2, timestamp_at(hours_per_month, 1), insert_ts=timestamp_at()),
    ]
    readings = [make_reading(row["packet_id"]) for row in packets]
    import_tables(store, tables(packets=packets, readings=readings), keep_orphans=True)
    expected_repairs = [
        (1, "shifted"),
        (2, "shifted"),
        (3, "arrival"),
        (4, "none"),
        (5, "arrival"),
    ]
    assert collect_tuples(maintenance.repair_packet_clocks(store)) == expected_repairs
    assert collect_tuples(
        store.read(PACKETS), "packet_id", "sensor_ts", "original_ts"
    ) == [
        (1, timestamp_at(0, -10), timestamp_at(0, 50)),
        (2, timestamp_at(5, -60), timestamp_at(5)),
        (3, timestamp_at(24), timestamp_at(-470_000)),
        (4, timestamp_at(-hours_per_month), None),
        (5, timestamp_at(), timestamp_at(hours_per_month, 1)),
    ]
    event_dates = [
        collect_tuples(store.read(table_def), "packet_id", "event_date")
        for table_def in (PACKETS, READINGS)
    ]
    assert (
        event_dates[0]
        == event_dates[1]
        == collect_tuples(store.read(PACKETS), "packet_id", "date(sensor_ts)")
    )
    version_after_repair = store.version
    assert collect_tuples(maintenance.repair_packet_clocks(store)) == expected_repairs
    assert store.version == version_after_repair
