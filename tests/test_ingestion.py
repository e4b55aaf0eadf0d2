"""Tests for node message ingestion. All messages, including malformed ones, are synthetic."""

import json
import random
from decimal import Decimal

import pytest

from airledger import Store
from airledger.operators.messages import parse_packets, parse_requests
from airledger.plans import ingest
from airledger.plans.setup import import_tables
from airledger.sources.envelopes import MESSAGE_FILES
from airledger.tables import NODES, PACKETS, READINGS, REJECTED_MESSAGES, SENSORS
from tests.builders import (
    timestamp_at,
    sort_tuples,
    message,
    make_node,
    make_packet,
    make_packet_body,
    make_reading,
    collect_dicts,
    make_registration_body,
    make_replacement_body,
    make_sensor,
    table,
    tables,
    collect_tuples,
)
from tests.one_by_one import Ledger

STORED_NODES = [
    make_node(1),
    make_node(2, active=False),
    make_node(3),
    make_node(4),
    make_node(5, node_name=None),
]
STORED_SENSORS = [
    make_sensor(1),
    make_sensor(2, description="a second active row in the same slot"),
    make_sensor(3, slot=2, active=None),
    make_sensor(4, slot=10),
    make_sensor(5, node_id=2, slot=2, active=False),
    make_sensor(6, node_id=3, name="heater"),
    make_sensor(7, node_id=9, description="its node is missing"),
]
NODE_NAMES = ["node-1"] * 6 + [
    "node-2",
    "node-3",
    "node-4",
    "NODE-1",
    "new",
    "nuovo è",
    "",
]
EDGE_CASE_VALUES = [
    None,
    True,
    "err",
    "12.5",
    " 1",
    "1e2",
    "01",
    2.5,
    -2.5,
    3.4e38,
    -1,
    [1],
    {"a": 1},
    "",
]
EXTRA_KEYS = ["Status", "fw", "Bat_Voltage", "s1_id", "t", "é", "S_ID", "a.b", ""]


def generate_random_messages(count: int, seed: int) -> list[dict]:
    rng, messages = random.Random(seed), []
    for seq in range(1, count + 1):
        name = rng.choice(NODE_NAMES)
        slots = {
            f"S{slot}_ID": rng.choice("ABC")
            for slot in rng.sample([1, 2, 3, 10], seq % 3)
        }
        attrs = rng.choice([{}, {"crew": [1, None]}, {"active since": 7}])
        kind = rng.choices(["packet", "register", "replace"], [8, 1, 2])[0]
        body = {
            "packet": make_packet_body(
                name, timestamp_at(seconds=rng.uniform(0, 2e5)), [1, 2, 3, 10], IAQ=seq
            ),
            "register": make_registration_body(
                name,
                lat=rng.choice([46.00005, -90.00004, 90.00005, 1e3]),
                attrs=attrs,
                **slots,
            ),
            "replace": make_replacement_body(name, attrs=attrs, **slots),
        }[kind]
        if rng.random() < 0.4:
            body[rng.choice([*body, *EXTRA_KEYS])] = rng.choice(EDGE_CASE_VALUES)
        if rng.random() < 0.1:
            del body[rng.choice(list(body))]
        text = json.dumps(body, indent=rng.choice([None, 1]), ensure_ascii=seq % 2 == 0)
        if rng.random() < 0.1:
            with_duplicate_keys = '{"node_id": 1, "T": "x", ' + text[1:]
            text = rng.choice(
                [
                    None,
                    "",
                    text[:-1],
                    text + "}",
                    f"[{text}]",
                    with_duplicate_keys,
                    f" {text}\n",
                ]
            )
        messages.append(
            message(seq * 3, rng.choice([kind] * 30 + [None, "Packet"]), text)
        )
    return messages


def assert_store_matches_reference(store: Store, messages: list[dict]) -> None:
    node_names_by_id = {row["node_id"]: row["node_name"] for row in STORED_NODES}
    expected = Ledger(
        {row["node_name"]: row for row in STORED_NODES},
        [
            row | {"node_name": node_names_by_id.get(row["node_id"]), "attrs": {}}
            for row in STORED_SENSORS
        ],
    ).take_all(messages)

    nodes = store.read(NODES)
    assert collect_tuples(
        nodes, "node_name", "description", "lat", "lon"
    ) == sort_tuples(
        (name, row["description"], row["lat"], row["lon"])
        for name, row in expected.nodes.items()
    )
    sensors = store.read(SENSORS).join(
        nodes.select("node_id", "node_name"), "node_id", "left"
    )
    imported_id_expr = "if(opened_seq is null, sensor_id, null)"
    columns = [
        "node_name",
        "name",
        "description",
        "active",
        "opened_seq",
        "retired_seq",
    ]
    actual = {
        row[:-1]: json.loads(row[-1])
        for row in collect_tuples(sensors, imported_id_expr, *columns, "attrs")
    }
    assert actual == {
        tuple(map(row.get, ["sensor_id", *columns])): row["attrs"]
        for row in expected.sensors
    }
    assert len(set(collect_tuples(sensors, "sensor_id"))) == len(expected.sensors)

    packets = store.read(PACKETS).join(nodes.select("node_id", "node_name"), "node_id")
    assert (
        collect_tuples(packets, "seq", "node_name", "sensor_ts", "p", "t", "rh")
        == expected.packets
    )
    assert {
        seq: json.loads(text) for seq, text in collect_tuples(packets, "seq", "attrs")
    } == expected.attrs
    readings = (
        store.read(READINGS).join(packets, "packet_id").join(sensors, "sensor_id")
    )
    actual = collect_tuples(
        readings, "seq", "name", imported_id_expr, "opened_seq", "r1", "r2", "volt"
    )
    assert actual == sort_tuples(expected.readings)
    assert (
        collect_tuples(store.read(REJECTED_MESSAGES), "seq", "reason", "body")
        == expected.refused
    )
    assert len({reason for _, reason, _ in expected.refused}) == 6


@pytest.fixture
def registered(store):
    import_tables(
        store, tables(nodes=STORED_NODES, sensors=STORED_SENSORS), keep_orphans=True
    )
    return store


def test_ingest_folder_is_idempotent_and_matches_sequential_reference(
    registered, tmp_path
):
    messages = generate_random_messages(1500, seed=1)
    folder = str(tmp_path / "messages")
    MESSAGE_FILES.land(table("node_messages", messages[::-1] + messages[::7]), folder)
    ingest.ingest_folder(registered, folder)
    ingest.ingest_folder(registered, folder)
    assert_store_matches_reference(registered, messages)


def test_overlapping_batches_without_broadcasts_match_reference(
    registered, as_if_large
):
    messages = generate_random_messages(900, seed=2)
    ingest.ingest(registered, table("node_messages", messages[:300]))
    ingest.ingest(registered, table("node_messages", messages[:100] + messages[250:]))
    assert_store_matches_reference(registered, messages)


def test_bucketed_registry_matches_reference(registered):
    messages = generate_random_messages(600, seed=5)
    registered.rebucket(3)
    for batch in messages[:15], messages[15:]:
        ingest.ingest(registered, table("node_messages", batch))
    assert_store_matches_reference(registered, messages)


def test_registry_can_be_ingested_before_packets(registered, tmp_path):
    messages = generate_random_messages(900, seed=3)
    folder = str(tmp_path / "messages")
    MESSAGE_FILES.land(table("node_messages", messages), folder)
    ingest.ingest_folder(registered, folder, kinds=["register", "replace"])
    assert registered.is_empty(PACKETS)
    ingest.ingest_folder(registered, folder)
    assert_store_matches_reference(registered, messages)


@pytest.mark.parametrize("kinds", [["register"], ["replace", "packet"], ["packet"]])
def test_filter_excluding_registry_messages_raises_before_writing(
    store, tmp_path, kinds
):
    MESSAGE_FILES.land(
        table("node_messages", generate_random_messages(50, seed=4)),
        str(tmp_path / "messages"),
    )
    with pytest.raises(ValueError, match="register and replace"):
        ingest.ingest_folder(store, str(tmp_path / "messages"), kinds)
    assert store.version == 0


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(store):
    export = tables(
        nodes=[make_node(1)],
        sensors=[make_sensor(1)],
        packets=[make_packet(1, node_id=2)],
        readings=[make_reading(2, 2)],
    )
    import_tables(store, export, keep_orphans=True)
    messages = [
        message(-5, "register", make_registration_body("new", S1_ID="A")),
        message(-4, "packet", make_packet_body("new")),
    ]
    ingest.ingest(store, table("node_messages", messages))
    new_readings = (
        store.read(PACKETS).filter("seq = -4").join(store.read(READINGS), "packet_id")
    )
    [ids] = collect_tuples(new_readings, "node_id", "sensor_id", "packet_id")
    assert min(ids) > 2


def test_out_of_order_request_is_quarantined(registered):
    for seq in (20, 10):
        replacement = message(
            seq, "replace", make_replacement_body(S1_ID=f"from {seq}")
        )
        ingest.ingest(registered, table("node_messages", [replacement]))
    assert collect_tuples(registered.read(REJECTED_MESSAGES), "seq", "reason") == [
        (10, "out_of_order")
    ]
    assert collect_tuples(
        registered.read(SENSORS).filter("opened_seq > 0"), "description"
    ) == [("from 20",)]


def test_early_packets_are_recovered_against_initial_node_sensors(store):
    messages = [
        message(1, "packet", make_packet_body()),
        message(2, "packet", make_packet_body(channels=[2])),
        message(3, "packet", make_packet_body("never registered")),
        message(4, "register", make_registration_body(S1_ID="first")),
        message(5, "replace", make_replacement_body(S1_ID="second", S2_ID="added")),
        message(6, "packet", make_packet_body(channels=[1, 2])),
    ]
    ingest.ingest(store, table("node_messages", messages))
    for _ in range(2):
        ingest.recover_early_packets(store)
    readings = store.read(READINGS).join(store.read(PACKETS), "packet_id")
    sensor_assignments = collect_tuples(
        readings.join(store.read(SENSORS), "sensor_id"), "seq", "description"
    )
    assert sensor_assignments == [(1, "first"), (6, "added"), (6, "second")]
    assert collect_tuples(store.read(REJECTED_MESSAGES), "seq") == [(2,), (3,)]


def test_corrupt_records_are_quarantined_once_without_failing_ingestion(
    registered, tmp_path
):
    valid_message = message(
        1, "packet", make_packet_body("node-4"), received_at=timestamp_at().isoformat()
    )
    lines = [
        json.dumps(valid_message),
        '{"seq": 2, "recei',
        '{"seq": 3, "body": "no arrival time"}',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "messages.jsonl").write_text("\n".join(lines))
    for _ in range(2):
        ingest.ingest_folder(registered, str(tmp_path / "in"))
    assert collect_tuples(registered.read(PACKETS), "seq") == [(1,)]
    assert collect_tuples(registered.read(REJECTED_MESSAGES), "reason", "body") == [
        ("bad_envelope", "no arrival time"),
        ("bad_envelope", lines[1]),
    ]


def test_only_strict_json_is_accepted():
    valid = json.dumps(make_packet_body())
    invalid = [
        valid + " x",
        valid + valid,
        valid + ",1",
        valid + ",1]",
        valid.replace('"', "'"),
        valid.replace("990", "NaN"),
        valid.replace("990", "0990"),
        valid.replace("}", ",}"),
        valid.replace("node-1", "node\t1"),
        "null",
    ]
    messages = [
        message(seq, "packet", body) for seq, body in enumerate([valid, *invalid])
    ]
    parsed = collect_tuples(
        parse_packets(table("node_messages", messages)), "seq", "reason"
    )
    assert [reason for _, reason in parsed] == [None] + ["bad_json"] * len(invalid)


def test_attrs_preserve_strings_and_numbers_that_overflow_double(store):
    edge_case_attrs = rf'"a": 1e999, "b": [-2.5E+400, 1.5e10, true], "c": "Infinity", "d": "\" 1e999", "e": {"9" * 400}'
    registration_body = json.dumps(make_registration_body(S1_ID="A")).replace(
        "{}", f"{{{edge_case_attrs}}}"
    )
    packet_body = f"{json.dumps(make_packet_body())[:-1]}, {edge_case_attrs}}}"
    messages = [
        message(1, "register", registration_body),
        message(2, "packet", packet_body),
    ]
    ingest.ingest(store, table("node_messages", messages))
    for table_def in PACKETS, SENSORS:
        [(attrs,)] = collect_tuples(store.read(table_def), "attrs")
        assert json.loads(attrs, parse_float=Decimal) == json.loads(
            f"{{{edge_case_attrs}}}", parse_float=Decimal
        )


def test_timestamp_rounds_half_up_across_hour_boundary():
    messages = [
        message(1, "packet", make_packet_body(ts=timestamp_at(1, offset)))
        for offset in (-0.501, -0.5)
    ]
    assert collect_tuples(
        parse_packets(table("node_messages", messages)), "sensor_ts"
    ) == [(timestamp_at(1, -1),), (timestamp_at(1),)]


def test_coordinates_are_rounded_from_exact_decimal_values():
    body = json.dumps(make_registration_body(lat=12, lon="-179.99995")).replace(
        "12", "90.000049999999999999"
    )
    [parsed] = collect_dicts(
        parse_requests(table("node_messages", [message(1, "register", body)]))
    )
    assert (parsed["reason"], parsed["lat"], parsed["lon"]) == (
        None,
        Decimal(90),
        Decimal(-180),
    )
