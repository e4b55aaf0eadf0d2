"""Packet validation for a node with far more registered slots than a real device. All messages are synthetic."""

from airledger.operators.messages import parse_requests
from airledger.operators.registry import MAX_INLINE_SLOTS, Registry
from airledger.operators.telemetry import validate_packets
from tests.builders import (
    message,
    make_node,
    make_packet_body,
    make_replacement_body,
    make_sensor,
    table,
    collect_tuples,
)


def test_validation_is_exact_with_slot_lookups_bounded_by_packet_size():
    installed_slots = range(MAX_INLINE_SLOTS + 6)
    bulk_replacement = make_replacement_body(
        **{f"S{slot}_ID": "A" for slot in range(100, 2_100)}
    )
    complete_body, incomplete_body = (
        make_packet_body(channels=slots)
        for slots in (installed_slots, set(installed_slots) - {9})
    )
    bodies = [
        complete_body,
        incomplete_body,
        bulk_replacement,
        complete_body,
        make_packet_body(),
    ]
    kinds = ["packet", "packet", "replace", "packet", "packet"]
    messages = table("node_messages", list(map(message, range(1, 6), kinds, bodies)))
    sensors = table(
        "sensors", [make_sensor(slot + 1, slot=slot) for slot in installed_slots]
    )
    registry = Registry.from_export(table("nodes", [make_node(1)]), sensors).after(
        parse_requests(messages)
    )

    assert collect_tuples(registry.directory, "size(slots)") == [(MAX_INLINE_SLOTS,)]
    validated_df = validate_packets(messages, registry)
    _, reasons, n_channels = zip(
        *collect_tuples(validated_df, "seq", "reason", "size(channels)")
    )
    assert reasons == (None, "bad_channel", "bad_channel", "bad_channel")
    assert n_channels[0] == len(installed_slots)
    assert n_channels[2] < 300 and n_channels[3] < 10
