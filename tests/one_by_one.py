"""Pure-Python reference for the Spark ingestion job. Processes messages one at a time in seq order."""

import json
import math
import re
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

SUFFIXES = ("_R1", "_R2", "_Voltage")
MISSING = object()


class MessageRejected(Exception):
    """Raised with the rejection reason when a message fails validation and is not applied."""


def require(condition, reason: str) -> None:
    if not condition:
        raise MessageRejected(reason)


def number(value) -> Decimal | None:
    if isinstance(value, bool) or not isinstance(value, int | float | str):
        return None
    if not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?", str(value)):
        return None
    return Decimal(str(value)) if abs(float(value)) < 1e15 else None


def round_half_up(value, precision: str = "1") -> Decimal:
    return number(value).quantize(Decimal(precision), ROUND_HALF_UP)


@dataclass
class Ledger:
    """In-memory model of the store's tables. Sensor rows reference their node by name."""

    nodes: dict[str, dict]
    sensors: list[dict]
    packets: list[tuple] = field(default_factory=list)
    readings: list[tuple] = field(default_factory=list)
    attrs: dict[int, dict] = field(default_factory=dict)
    refused: list[tuple] = field(default_factory=list)

    def take_all(self, messages: list[dict]) -> "Ledger":
        for seq, message in sorted(
            {message["seq"]: message for message in messages}.items()
        ):
            try:
                self._take(message)
            except MessageRejected as exc:
                self.refused.append((seq, str(exc), message["body"]))
        return self

    def _take(self, message: dict) -> None:
        handlers = {
            "packet": self._packet,
            "register": self._register,
            "replace": self._replace,
        }
        require(message["kind"] in handlers, "unknown_kind")
        try:
            body = json.loads(message["body"] or "", parse_constant=int)
        except ValueError:
            body = None
        require(isinstance(body, dict), "bad_json")
        require(isinstance(body.get("node_id"), str), "bad_fields")
        slots = {
            key: label
            for key, label in body.items()
            if key[:1] == "S" and key.endswith("_ID")
        }
        handlers[message["kind"]](message, body, slots)

    def _active(self, node_name: str, slot: str | None = None) -> list[dict]:
        active_sensors = (
            row
            for row in self.sensors
            if row["node_name"] == node_name and row["active"]
        )
        return [row for row in active_sensors if slot in (None, row["name"])]

    def _open(self, node_name: str, slot: str, seq: int) -> dict:
        self.sensors.append(
            {"node_name": node_name, "name": slot, "active": True, "opened_seq": seq}
        )
        return self.sensors[-1]

    @staticmethod
    def _require_labels(body: dict, slots: dict) -> None:
        has_valid_labels = all(isinstance(label, str) for label in slots.values())
        require(
            slots and has_valid_labels and isinstance(body.get("attrs"), dict),
            "bad_fields",
        )

    def _register(self, message: dict, body: dict, slots: dict) -> None:
        require(
            None not in (number(body.get("lat")), number(body.get("lon"))), "bad_fields"
        )
        require(isinstance(body.get("description", MISSING), str | None), "bad_fields")
        if slots:
            self._require_labels(body, slots)
        lat = round_half_up(body["lat"], "0.0001")
        lon = round_half_up(body["lon"], "0.0001")
        require(abs(lat) <= 90 and abs(lon) <= 180, "bad_coordinates")
        node_name = body["node_id"]
        self.nodes[node_name] = {
            "description": body["description"],
            "lat": lat,
            "lon": lon,
        }
        for slot, label in slots.items():
            for row in self._active(node_name, slot) or [
                self._open(node_name, slot, message["seq"])
            ]:
                row.update(description=label, attrs=body["attrs"])

    def _replace(self, message: dict, body: dict, slots: dict) -> None:
        self._require_labels(body, slots)
        require(body["node_id"] in self.nodes, "unknown_node")
        attrs = body["attrs"] | {
            "active since": f"{message['received_at']:%Y-%m-%d %H:%M:%S}"
        }
        for slot, label in slots.items():
            for row in self._active(body["node_id"], slot):
                row.update(active=False, retired_seq=message["seq"])
            self._open(body["node_id"], slot, message["seq"]).update(
                description=label, attrs=attrs
            )

    def _packet(self, message: dict, body: dict, _: dict) -> None:
        seq = message["seq"]
        node_name = body["node_id"]
        millis = number(body.get("timestamp"))
        weather = [body.get(key, MISSING) for key in ("P", "T", "RH")]
        require(millis is not None and 0 <= millis <= 1e14, "bad_fields")
        require(
            all(value is None or number(value) is not None for value in weather),
            "bad_fields",
        )
        require(node_name in self.nodes, "unknown_node")
        readings = []
        for row in self._active(node_name):
            require(
                row["name"][:1] == "S" and row["name"].endswith("_ID"), "bad_channel"
            )
            r1, r2, voltage = (
                body.get(row["name"][:-3] + suffix) for suffix in SUFFIXES
            )
            require(None not in map(number, (r1, r2, voltage)), "bad_channel")
            sensor_key = row["name"], row.get("sensor_id"), row.get("opened_seq")
            readings.append(
                (seq, *sensor_key, float(r1), int(round_half_up(r2)), float(voltage))
            )
        self.readings += readings
        measured_at = datetime.fromtimestamp(math.floor((millis + 500) / 1000), UTC)
        self.packets.append(
            (
                seq,
                node_name,
                measured_at,
                *(v if v is None else float(v) for v in weather),
            )
        )
        self.attrs[seq] = {
            key: value
            for key, value in body.items()
            if key[:1] != "S"
            and not key.endswith(SUFFIXES)
            and key not in ("timestamp", "node_id", "P", "T", "RH")
        }
