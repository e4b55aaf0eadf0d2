"""Stream-stream join of packets from nodes at stations with the NO2 value polled for the same hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions import json_values as js
from airledger.functions.times import hour_start, add_hours
from airledger.operators.integrity import anti_join_stored
from airledger.operators.messages import parse_valid_packets
from airledger.operators.observations import parse_pairs
from airledger.operators.spatial import find_colocated_stations
from airledger.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_lookup_table,
)
from airledger.sources.envelopes import MESSAGE_FILES, OBSERVATION_FILES
from airledger.store import Store, append, collect_partition_names
from airledger.streaming.run import Run
from airledger.tables import Table

# `ts` is the end of the packet's hour, and `event_date` is the date of `ts`.
STATION_PACKETS = Table(
    "station_packets",
    {
        "seq": "bigint",
        "node_name": "string",
        "station": "string",
        "sensor_ts": "timestamp",
        "iaq": "double",
        "voc": "double",
        "ts": "timestamp",
        "event_date": "date",
    },
    partition="event_date",
)

POLLED_NO2 = Table(
    "polled_no2",
    {"station": "string", "ts": "timestamp", "no2": "double", "event_date": "date"},
    partition="event_date",
)

PACKETS_WITH_NO2 = Table(
    "packets_with_no2",
    {
        **STATION_PACKETS.without("ts", "event_date").columns,
        "no2": "double",
        "event_date": "date",
    },
    partition="event_date",
)

STATION_HOUR_KEY = ["station", "ts", "event_date"]


def stream_packets_with_no2(
    store: Store,
    message_folder: str,
    observation_folder: str,
    nodes: DataFrame,
    stations: DataFrame,
    datastreams: DataFrame,
    run: Run,
) -> StreamingQuery:
    """Append each packet to `packets_with_no2` once the first NO2 value for its hour has been polled.

    Either side of the join may arrive first, with any delay. Both sides are stored, and each batch's
    new rows are joined to the matching date partitions of the other side.
    """
    node_stations = find_colocated_stations(nodes, stations).join(nodes, "node_id")
    messages = MESSAGE_FILES.stream(store.spark, message_folder)
    packets = (
        parse_valid_packets(messages)
        .join(
            checkpoint_lookup_table(node_stations.select("node_name", "station")),
            "node_name",
        )
        .select(
            "seq",
            "node_name",
            "station",
            "sensor_ts",
            js.parse_bounded_number(js.get_field("IAQ")).alias("iaq"),
            js.parse_bounded_number(js.get_field("VOC")).alias("voc"),
            add_hours(hour_start("sensor_ts"), 1).alias("ts"),
        )
    )
    pages = OBSERVATION_FILES.stream(store.spark, observation_folder)
    polls = pages.filter("job = 'poll' and seq is not null").join(
        datastreams.filter("pollutant = 'NO2'"), "datastream_id"
    )
    no2_values = (
        parse_pairs(polls)
        .filter("reason is null")
        .selectExpr("seq", "station", "ts", "struct(seq, position, result) as offer")
    )
    combined = packets.unionByName(no2_values, allowMissingColumns=True)
    return run.start(
        combined.withColumn("event_date", F.to_date("ts")), store, _match_batch
    )


def _match_batch(store: Store, batch: DataFrame) -> None:
    batch, metrics = checkpoint_with_metrics(
        batch, days=collect_partition_names("event_date")
    )
    existing_packets = store.read(STATION_PACKETS, metrics["days"])
    existing_no2 = store.read(POLLED_NO2, metrics["days"])
    new_packets = STATION_PACKETS.conform(
        anti_join_stored(
            batch.filter("offer is null").dropDuplicates(["seq"]),
            existing_packets,
            ["seq"],
        )
    )
    new_no2 = checkpoint(
        batch.filter("offer is not null")
        .groupBy(*STATION_HOUR_KEY)
        .agg(F.expr("min(offer).result as no2"))
        .join(existing_no2, STATION_HOUR_KEY, "left_anti")
    )
    matches = new_packets.join(
        existing_no2.unionByName(new_no2), STATION_HOUR_KEY
    ).unionByName(
        existing_packets.join(checkpoint_lookup_table(new_no2), STATION_HOUR_KEY)
    )
    store.commit(
        append(STATION_PACKETS, new_packets),
        append(POLLED_NO2, new_no2),
        append(PACKETS_WITH_NO2, matches),
    )
