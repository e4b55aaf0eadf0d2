"""Builders for small test tables. All names, messages and pages are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.sources.export import EXPORT_TABLES

START = datetime(2024, 3, 26, tzinfo=UTC)
CSV_HEADER = "Stazione,Inquinante,Data,Ora,Valore,Unità di misura"


def timestamp_at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(hours=hours, seconds=seconds)


def make_df(schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    )


def table(name: str, rows: list) -> DataFrame:
    """Build a DataFrame with the schema of the named export table."""
    return make_df(EXPORT_TABLES[name].schema, rows)


def tables(**rows_by_table: list) -> dict[str, DataFrame]:
    """Build several export tables, keyed by table name."""
    return {name: table(name, rows) for name, rows in rows_by_table.items()}


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (default: all columns) as sorted tuples, nulls last."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sort_tuples(tuple(row.values()) for row in collect_dicts(selected_df))


def sort_tuples(rows) -> list[tuple]:
    """Sort tuples with nulls last, matching the order of `collect_tuples`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def to_decimal_degrees(value: float) -> Decimal:
    return Decimal(f"{value:.4f}")


def make_node(node_id: int, lat: float = 46, lon: float = 11, **columns) -> dict:
    position = {"lat": to_decimal_degrees(lat), "lon": to_decimal_degrees(lon)}
    labels = {"node_name": f"node-{node_id}", "description": "roof", "attrs": "{}"}
    return {"node_id": node_id, "active": True} | position | labels | columns


def make_station(station_id: int, lat: float = 46, lon: float = 11, **columns) -> dict:
    position = {"lat": to_decimal_degrees(lat), "lon": to_decimal_degrees(lon)}
    return (
        {"station_id": station_id, "station": f"station-{station_id}"}
        | position
        | columns
    )


def make_sensor(sensor_id: int, node_id: int = 1, slot: int = 1, **columns) -> dict:
    labels = {"name": f"S{slot}_ID", "description": "ZnO_lot01", "attrs": "{}"}
    return (
        {"sensor_id": sensor_id, "node_id": node_id, "active": True} | labels | columns
    )


def make_packet(
    packet_id: int, node_id: int = 1, ts: datetime = START, **columns
) -> dict:
    timestamps = {"insert_ts": ts, "sensor_ts": ts}
    return (
        {"packet_id": packet_id, "node_id": node_id, "attrs": "{}"}
        | timestamps
        | columns
    )


def make_reading(packet_id: int, sensor_id: int = 1, r2: int = 1000) -> dict:
    return {
        "packet_id": packet_id,
        "sensor_id": sensor_id,
        "r1": 100.0,
        "r2": r2,
        "volt": 3.0,
    }


def message(seq: int, kind: str | None, body: dict | str | None, **columns) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    envelope = {
        "seq": seq,
        "received_at": timestamp_at(seconds=seq),
        "sender": "modem",
        "kind": kind,
    }
    return envelope | {"body": body_text} | columns


def make_packet_body(
    name: str = "node-1", ts: datetime = START, channels=(1,), **overrides
) -> dict:
    body = {
        "node_id": name,
        "timestamp": round(ts.timestamp() * 1000),
        "P": 990,
        "T": 20,
        "RH": 50,
    }
    for channel in channels:
        body |= {
            f"S{channel}_R1": 100.5,
            f"S{channel}_R2": 1000,
            f"S{channel}_Voltage": 3.25,
        }
    return body | overrides


def make_registration_body(name: str = "node-1", **overrides) -> dict:
    return {
        "node_id": name,
        "lat": 46,
        "lon": 11,
        "description": "roof",
        "attrs": {},
    } | overrides


def make_replacement_body(name: str = "node-1", **overrides) -> dict:
    return {"node_id": name, "attrs": {}} | overrides


def make_bulletin(seq: int, *lines: str, header: str = CSV_HEADER, **columns) -> dict:
    request = {
        "station_list": "1",
        "date_from": date(2023, 12, 27),
        "date_to": START.date(),
    }
    page = {"seq": seq, "fetched_at": START, "run_id": 1, "job": "backfill"}
    return (
        page
        | request
        | {"body": "\r\n".join([header, *lines]).encode("cp1252")}
        | columns
    )


def make_pair(end_hour: int, result) -> list:
    start, end = (
        f"{timestamp_at(hour):%Y-%m-%dT%H:%M:%S}.000Z"
        for hour in (end_hour - 1, end_hour)
    )
    return [f"{start}/{end}", result]


def make_observation_page(seq: int, *pairs, **columns) -> dict:
    page = {
        "seq": seq,
        "fetched_at": timestamp_at(seconds=seq),
        "job": "poll",
        "datastream_id": 1,
    }
    return page | {"body": json.dumps({"value": [{"dataArray": pairs}]})} | columns
