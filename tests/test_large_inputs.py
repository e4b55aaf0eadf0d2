"""Scalability tests for what jobs shuffle, scan and hold in memory. All input is synthetic."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from airledger import scratch
from airledger.files import Directory
from airledger.operators import registry, reports, series, spatial
from airledger.plans import feeds, hourly, ingest
from airledger.plans.setup import import_tables
from airledger.queries import ingestion
from airledger.sources.envelopes import MESSAGE_FILES
from airledger.sources.export import write_export
from airledger.streaming import monitors
from airledger.streaming.run import Run
from airledger.tables import (
    HOURLY,
    MEASUREMENTS,
    NODES,
    PACKETS,
    READINGS,
    REJECTED_MESSAGES,
    SENSORS,
)
from tests import builders as made
from tests.builders import (
    timestamp_at,
    message,
    make_packet_body,
    table,
    tables,
    collect_tuples,
)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode="formatted")
    return output.getvalue()


def get_shuffle_columns(plans: list[str]) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the query plans."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame that a test writes to Parquet or checkpoints."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def capture_write(writer, *args, **options):
        captured_plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **options)

    def capture_checkpoint(df):
        captured_plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    monkeypatch.setattr(df_class, "checkpoint", capture_checkpoint)
    return captured_plans


@pytest.fixture
def fleet():
    return tables(
        nodes=[made.make_node(1), made.make_node(2)],
        sensors=[made.make_sensor(1, 1), made.make_sensor(2, 2)],
    )


def test_report_covers_short_and_long_sensor_histories_without_shuffle_on_write(
    store, fleet, plans, monkeypatch
):
    monkeypatch.setattr(registry, "LISTED_SENSORS", 2, raising=False)
    import_tables(store, fleet)
    packets = [("packet", make_packet_body(name)) for name in ("node-1", "node-2")]
    replacements = [
        ("replace", made.make_replacement_body(name, S1_ID="new"))
        for name in ("node-1", "node-2")
    ]
    events = [
        *packets,
        *replacements,
        *packets,
        replacements[1],
        ("packet", make_packet_body("node-2", S1_R2=3000)),
    ]
    messages = [message(seq, kind, body) for seq, (kind, body) in enumerate(events)]
    hourly.ingest_and_report(store, table("node_messages", messages + messages[-1:]))

    assert collect_tuples(
        store.read(HOURLY), "node_name", "sensor_description", "ts", "heater_res"
    ) == [
        ("node-1", "ZnO_lot01", timestamp_at(), 1000),
        ("node-1", "new", timestamp_at(), 1000),
        ("node-2", "ZnO_lot01", timestamp_at(), 1000),
        ("node-2", "new", timestamp_at(), 2000),
    ]
    recomputed = reports.readings_hourly(
        *map(store.read, (READINGS, PACKETS, SENSORS, NODES))
    )
    assert collect_tuples(store.read(HOURLY).drop("event_date")) == collect_tuples(
        recomputed
    )
    assert not any({"_salt", "ts"} <= columns for columns in get_shuffle_columns(plans))
    scratch_entries = Directory(
        store.spark, scratch.get_shared_folder(store.spark)
    ).names()
    assert not any(name.startswith("spool") for name in scratch_entries)


def test_resent_packets_are_deduplicated_without_shuffling_bodies(
    store, plans, tmp_path
):
    for batch in ([(2, 0), (1, 0), (1, 0)], [(1, 0), (3, 0), (4, 1), (4, 1)]):
        messages = [
            message(seq, "packet", make_packet_body(ts=timestamp_at(hour)))
            for seq, hour in batch
        ]
        MESSAGE_FILES.land(table("node_messages", messages), f"{tmp_path}/in")
        monitors.stream_drop_resent(
            store, f"{tmp_path}/in", Run(f"{tmp_path}/progress")
        ).awaitTermination()
    assert collect_tuples(store.read(monitors.SAMPLES), "seq") == [(1,), (4,)]
    assert get_shuffle_columns(plans) and not any(
        "body" in columns for columns in get_shuffle_columns(plans)
    )


def exported(folder, fleet, messages) -> str:
    for name, df in (fleet | tables(node_messages=messages)).items():
        write_export(df, str(folder), name)
    return str(folder)


def test_ingest_readings_accepts_bare_and_quoted_numbers_and_joins_without_sort(
    spark, fleet, tmp_path
):
    values = [1.5, "2e1", True, None, " 3", "4d", "NaN", [5]]
    messages = [
        message(seq, "packet", make_packet_body(S1_R1=value))
        for seq, value in enumerate(values)
    ]
    readings = ingestion.ingest_readings(spark, exported(tmp_path, fleet, messages))
    assert "ShuffledHashJoin" in get_query_plan(
        readings
    ) and "Sort" not in get_query_plan(readings)
    assert collect_tuples(readings, "seq", "r1") == [(0, 1.5), (1, 20.0)]


def test_daily_stats_avoid_broadcast_and_sort_aggregate():
    max_long = 2**63 - 1
    rows = [
        ("A", "O3", timestamp_at(hour), value)
        for hour, value in [(1, max_long - 1), (23, max_long), (24, max_long), (25, -1)]
    ]
    stats = series.daily_pollutant_stats(
        table("measurements", [*rows, ("A", "Ozono", timestamp_at(1), max_long)])
    )
    assert "Broadcast" not in get_query_plan(
        stats
    ) and "SortAggregate" not in get_query_plan(stats)
    assert collect_tuples(stats, "n_hours", "peak_ts") == [
        (0, None),
        (3, timestamp_at(23)),
    ]


def test_packets_and_readings_are_written_once_without_shuffle(store, fleet, plans):
    import_tables(store, fleet)
    plans.clear()
    for seqs in ([1, 2, 2], [2, 3]):
        ingest.ingest(
            store,
            table(
                "node_messages",
                [message(seq, "packet", make_packet_body()) for seq in seqs],
            ),
        )
    assert collect_tuples(
        store.read(READINGS).join(store.read(PACKETS), "packet_id"), "seq"
    ) == [(1,), (2,), (3,)]
    assert not any("packet_id" in columns for columns in get_shuffle_columns(plans))


@pytest.mark.parametrize(("damaged", "n_scans"), [([], 2), ([{"body": "cut off"}], 3)])
def test_report_rescans_input_only_when_corrupt_records_are_found(
    store, fleet, plans, tmp_path, damaged, n_scans
):
    messages = [
        message(seq, "packet", make_packet_body(S1_R2=seq)) for seq in (1, 3, 3)
    ]
    MESSAGE_FILES.land(table("node_messages", messages + damaged), f"{tmp_path}/in")
    ingest.ingest_to_hourly(store, f"{tmp_path}/in", **fleet)
    assert collect_tuples(store.read(HOURLY), "heater_res") == [(2,)]
    assert store.read(REJECTED_MESSAGES).count() == len(damaged)
    assert sum("Scan json" in plan for plan in plans) == n_scans


def test_sensor_layouts_are_shared_when_node_lookup_exceeds_broadcast_limit(
    store, plans, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 4000)
    sensors = [
        made.make_sensor(10 * n + slot, n, slot)
        for n in range(1, 21)
        for slot in range(8)
    ]
    import_tables(
        store, tables(nodes=[made.make_node(n) for n in range(1, 22)], sensors=sensors)
    )
    bodies = [
        make_packet_body(channels=range(8)),
        make_packet_body(channels=range(7)),
        make_packet_body("node-21"),
    ]
    messages = [message(seq, "packet", body) for seq, body in enumerate(bodies)]
    ingest.ingest(store, table("node_messages", messages))
    assert collect_tuples(store.read(PACKETS), "seq") == [(0,), (2,)]
    assert store.read(READINGS).count() == 8
    assert not any("document" in columns for columns in get_shuffle_columns(plans))


def test_recovery_counts_only_readings_of_recovered_packets(spark, fleet, tmp_path):
    messages = [message(seq, "packet", make_packet_body("new")) for seq in (1, 3)]
    messages.append(
        message(2, "register", made.make_registration_body("new", S1_ID="A"))
    )
    recovered = ingestion.recover_early_packets(
        spark, exported(tmp_path, fleet, messages)
    )
    assert re.search(
        r"Right keys \[1\]: \[packet_id#\w+\]\nJoin type: LeftSemi",
        get_query_plan(recovered),
    )
    assert collect_tuples(recovered, "seq", "n_readings") == [(1, 1)]


def test_interpolation_partition_count_scales_with_input_size(
    spark, plans, monkeypatch
):
    monkeypatch.setattr("airledger.concurrency.ROWS_PER_TASK", 10, raising=False)
    n_tasks = spark.sparkContext.defaultParallelism + 3
    hours = range(10 * n_tasks)
    measurements = [("station-1", "NO2", timestamp_at(hour), hour) for hour in hours]
    inputs = tables(
        nodes=[made.make_node(1)],
        stations=[made.make_station(1)],
        measurements=measurements,
    )
    estimates = spatial.interpolate_at_nodes(**inputs)
    assert collect_tuples(estimates, "ts", "estimate") == [
        (timestamp_at(hour), hour) for hour in hours
    ]
    assert f", {n_tasks}), REPARTITION_BY_NUM" in plans[-1]


def test_large_load_joins_stored_measurements_once(store, plans, as_if_large):
    import_tables(store, tables(measurements=[("A", "O3", timestamp_at(1), 7)]))
    plans.clear()
    pages = table(
        "observation_pages",
        [made.make_observation_page(1, made.make_pair(1, 8), made.make_pair(2, 9))],
    )
    feeds.load_polls(store, pages, table("datastreams", [(1, "A", "O3")]))
    assert collect_tuples(store.read(MEASUREMENTS), "ts", "value") == [
        (timestamp_at(1), 7),
        (timestamp_at(2), 9),
    ]
    assert not any("LeftSemi" in plan for plan in plans)
