"""Reports over the stored telemetry.

Readings are always reduced by ids before labels are joined on, so a busy node or sensor is
aggregated where its rows lie and never becomes a hot join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.concurrency import repartition_by_row_count
from airledger.functions import json_values as js
from airledger.functions.times import hour_start
from airledger.tables import AMBIENT_VALUES, REPORT_LABELS, REPORT_VALUES

# The key of each ambient value in a packet's attrs.
AMBIENT_KEYS = {name: name.upper() for name in AMBIENT_VALUES} | {
    "iac_comp": "IAC_comp"
}

# What reports call the stored values of a reading.
CHANNEL_NAMES = {"r1": "signal_res", "r2": "heater_res"}

TOTALS_KEY = ["node_id", "sensor_id", "ts"]


def with_ambient(packets: DataFrame, *names: str) -> DataFrame:
    """Add the named ambient values, or all, from `attrs`.

    Pressure, temperature and humidity have columns, but older packets hold them in `attrs`.
    """
    values = {}
    for name in names or AMBIENT_VALUES:
        value = js.parse_bounded_number(js.get_field(AMBIENT_KEYS[name]))
        values[name] = F.coalesce(name, value) if name in packets.columns else value
    return js.with_parsed_json(packets, "attrs").withColumns(values).drop("document")


def join_packet_times(readings: DataFrame, packets: DataFrame) -> DataFrame:
    """The readings whose packet exists, with its `node_id` and `sensor_ts`."""
    return readings.join(
        packets.select("packet_id", "node_id", "sensor_ts"), "packet_id"
    )


def readings_detail(
    readings: DataFrame, packets: DataFrame, sensors: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Every reading with its labels and its packet's ambient values, in time order."""
    rows = add_report_labels(_join_packets(readings, packets), sensors, nodes)
    rows = rows.withColumnsRenamed(CHANNEL_NAMES | {"sensor_ts": "ts"})
    return sort_by_time(rows, ties=("packet_id", "sensor_id"))


def readings_hourly(
    readings: DataFrame, packets: DataFrame, sensors: DataFrame, nodes: DataFrame
) -> DataFrame:
    """The main report: 14 means per hour and per node and sensor label, in time order."""
    return sort_by_time(
        compute_hourly_means(
            add_report_labels(
                aggregate_stored_readings(readings, packets), sensors, nodes
            )
        )
    )


def sort_by_time(report: DataFrame, ties: Sequence[str] = REPORT_LABELS) -> DataFrame:
    """The columns of a detail or hourly report, ascending by time, with unknown times last.

    Ordering by `ties` as well lets the sort split the many rows of one time among its tasks.
    """
    return report.orderBy(F.asc_nulls_last("ts"), *ties).select(
        *REPORT_LABELS, "ts", *REPORT_VALUES
    )


def aggregate_stored_readings(readings: DataFrame, packets: DataFrame) -> DataFrame:
    """The `hourly_totals` of stored readings. Those without a packet have no node and no hour."""
    return compute_hourly_totals(_join_packets(readings, packets))


def compute_hourly_totals(readings: DataFrame, *kept: str) -> DataFrame:
    """Sum and count each value per node, sensor and hour, for readings with their packet's values.

    Columns that follow from these three may be `kept`.
    """
    rows = readings.withColumnsRenamed(CHANNEL_NAMES).withColumn(
        "ts", hour_start("sensor_ts")
    )
    return rows.groupBy(*TOTALS_KEY, *kept).agg(
        *(F.expr(f"sum(double({name})) as {name}_sum") for name in REPORT_VALUES),
        *(F.expr(f"count({name}) as {name}_count") for name in REPORT_VALUES),
    )


def add_report_labels(
    rows: DataFrame, sensors: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add the `REPORT_LABELS` of each row's sensor and node, null where that is missing."""
    sensor_labels = sensors.selectExpr(
        "sensor_id", "name as sensor_name", "description as sensor_description"
    )
    node_labels = nodes.selectExpr(
        "node_id", "node_name", "description as node_description"
    )
    return rows.join(sensor_labels, "sensor_id", "left").join(
        node_labels, "node_id", "left"
    )


def update_report_labels(
    rows: DataFrame, sensors: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Give labelled rows the present labels of these sensors and nodes; the former ones become `before`."""
    present = {
        "node": nodes.selectExpr(
            "node_id", "struct(node_name as name, description) as node"
        ),
        "sensor": sensors.selectExpr(
            "sensor_id", "struct(name, description) as sensor"
        ),
    }
    rows = rows.withColumn("before", F.struct(*REPORT_LABELS))
    for kind, labels in present.items():
        updates = {
            f"{kind}_{label}": F.expr(
                f"if({kind} is null, {kind}_{label}, {kind}.{label})"
            )
            for label in ("name", "description")
        }
        rows = rows.join(labels, f"{kind}_id", "left").withColumns(updates).drop(kind)
    return rows


def merge_totals(totals: DataFrame, n_rows: int, part: Column) -> DataFrame:
    """Add up some `n_rows` labelled `hourly_totals`, gathered by a `part` that follows from labels and hour.

    `n_alike` counts the resulting rows that have the same labels and hour.
    """
    keys = [*TOTALS_KEY, *REPORT_LABELS, "event_date"]
    sums = [
        F.expr(f"sum({name}) as {name}") for name in totals.columns if name not in keys
    ]
    added = (
        repartition_by_row_count(totals.withColumn("part", part), n_rows, "part")
        .groupBy("part", *keys)
        .agg(*sums)
    )
    # In this order, the ambient sums that a node's sensors share lie side by side and compress well.
    alike = Window.partitionBy("part", *REPORT_LABELS[:2], "ts", *REPORT_LABELS[2:])
    return added.withColumn("n_alike", F.count("*").over(alike)).drop("part")


def compute_means_from_merged_totals(totals: DataFrame, part: Column) -> DataFrame:
    """The `hourly_means` of the result of `add_totals`. Only rows that merge with others are shuffled."""
    means = (
        f"try_divide({name}_sum, {name}_count) as {name}" for name in REPORT_VALUES
    )
    alone = totals.filter("n_alike = 1").selectExpr(
        *REPORT_LABELS, "ts", *means, "event_date"
    )
    return alone.unionByName(
        compute_hourly_means(totals.filter("n_alike > 1")).repartition(part)
    )


def compute_hourly_means(totals: DataFrame) -> DataFrame:
    """Turn labelled totals into the hourly report. Ids with equal labels merge, each reading weighing one."""
    means = [
        F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) as {name}")
        for name in REPORT_VALUES
    ]
    return (
        totals.groupBy(*REPORT_LABELS, "ts")
        .agg(*means)
        .withColumn("event_date", F.to_date("ts"))
    )


def readings_rollup(readings: DataFrame, packets: DataFrame) -> DataFrame:
    """Summarize readings per sensor and day, with subtotals per node and day, per day and overall.

    Each packet is counted at its lowest sensor, which makes the distinct count a plain sum.
    """
    leaders = readings.groupBy("packet_id").agg(F.min("sensor_id").alias("leader"))
    sensor_days = (
        join_packet_times(readings, packets)
        .join(leaders, "packet_id")
        .groupBy(F.to_date("sensor_ts").alias("event_date"), "node_id", "sensor_id")
        .agg(
            F.expr("count(*) as n"),
            F.expr("count_if(sensor_id = leader) as n_led"),
            *(
                F.expr(f"sum(double({name})) as {name}")
                for name in ("r1", "r2", "volt")
            ),
            F.expr("min(r2) as min_r2"),
            F.expr("max(r2) as max_r2"),
        )
    )
    grain = """case grouping_id()
        when 0 then 'sensor_day' when 1 then 'node_day' when 3 then 'day' else 'all' end"""
    levels = sensor_days.rollup("event_date", "node_id", "sensor_id").agg(
        F.expr(f"{grain} as grain"),
        F.expr("sum(n) as n_readings"),
        F.expr("if(grouping_id() = 0, sum(n), sum(n_led)) as n_packets"),
        *(
            F.expr(f"sum({name}) / sum(n) as mean_{name}")
            for name in ("r1", "r2", "volt")
        ),
        F.expr("min(min_r2) as min_r2"),
        F.expr("max(max_r2) as max_r2"),
    )
    return levels.selectExpr("grain", "* except (grain)")


def node_hourly_wide(
    packets: DataFrame, readings: DataFrame, sensors: DataFrame, n_slots: int = 8
) -> DataFrame:
    """One row per node and hour, with its weather and the mean resistance of each slot."""
    hour = hour_start("sensor_ts").alias("ts")
    weather = (
        with_ambient(packets, "p", "t", "rh")
        .groupBy("node_id", hour)
        .agg(
            F.count("*").alias("n_packets"),
            *(F.avg(name).alias(name) for name in ("p", "t", "rh")),
        )
    )
    slot_means = [
        F.expr(
            f"sum(total) filter (where name = 'S{slot}_ID')"
            f" / sum(n) filter (where name = 'S{slot}_ID') as s{slot}_r2"
        )
        for slot in range(1, n_slots + 1)
    ]
    resistances = (
        join_packet_times(readings, packets)
        .groupBy("node_id", hour, "sensor_id")
        .agg(F.expr("sum(double(r2)) as total"), F.expr("count(*) as n"))
        .join(sensors.select("sensor_id", "name"), "sensor_id")
        .groupBy("node_id", "ts")
        .agg(*slot_means)
    )
    return weather.join(resistances, ["node_id", "ts"], "left")


def active_sensor_status(
    sensors: DataFrame, nodes: DataFrame, readings: DataFrame, packets: DataFrame
) -> DataFrame:
    """Each active sensor with its number of readings, and the latest by its node's clock."""
    latest = (
        join_packet_times(readings, packets)
        .groupBy("sensor_id")
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("max(struct(sensor_ts, packet_id, r1, r2, volt)) as latest"),
        )
    )
    return (
        sensors.filter("active")
        .join(nodes.select("node_id", "node_name"), "node_id", "left")
        .join(latest, "sensor_id", "left")
        .selectExpr(
            "sensor_id",
            "node_name",
            "name",
            "description",
            "coalesce(n_readings, 0) as n_readings",
            *(f"latest.{name} as {name}" for name in ("sensor_ts", "r1", "r2", "volt")),
        )
    )


def _join_packets(readings: DataFrame, packets: DataFrame) -> DataFrame:
    """Left-join the packets, whose attrs are parsed once each rather than once per reading."""
    headers = with_ambient(packets).select(
        "packet_id", "node_id", "sensor_ts", *AMBIENT_VALUES
    )
    return readings.join(headers, "packet_id", "left")
