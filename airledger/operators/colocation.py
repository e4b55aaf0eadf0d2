"""Join hourly sensor means to measurements from colocated official stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import correlation
from airledger.functions.times import hour_start, add_hours
from airledger.operators.reports import with_ambient
from airledger.operators.spatial import find_colocated_stations
from airledger.scratch import checkpoint_lookup_table

NODE_SENSOR_KEY = ["node_id", "sensor_id"]

# Minimum hours of overlapping sensor and station data needed to estimate a sensor's response.
MIN_HOURS = 12


def aggregate_sensor_hours(readings: DataFrame, packets: DataFrame) -> DataFrame:
    """Aggregate positive readings into `mean_r2` and mean `t` and `rh` per node, sensor and hour `ts`."""
    packet_metadata = packets.select(
        "packet_id", "node_id", hour_start("sensor_ts").alias("ts"), "t", "rh"
    )
    return (
        readings.filter("r2 > 0")
        .join(packet_metadata, "packet_id")
        .groupBy(*NODE_SENSOR_KEY, "ts")
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("avg(r2) as mean_r2"),
            F.expr("avg(t) as t"),
            F.expr("avg(rh) as rh"),
        )
    )


def get_official_hours(measurements: DataFrame) -> DataFrame:
    """Return non-negative official measurements, with `ts` shifted to the start of the hour they cover."""
    return measurements.filter("value >= 0").select(
        "station", "pollutant", add_hours("ts", -1).alias("ts"), "value"
    )


def join_colocated_hours(
    readings: DataFrame,
    packets: DataFrame,
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Join `aggregate_sensor_hours` to colocated station values, one row per sensor, hour and pollutant."""
    node_stations = checkpoint_lookup_table(find_colocated_stations(nodes, stations))
    sensor_hours = aggregate_sensor_hours(
        readings, packets.join(node_stations, "node_id", "left_semi")
    )
    return sensor_hours.join(node_stations, "node_id").join(
        get_official_hours(measurements), ["station", "ts"]
    )


def sensor_station_hourly(
    readings: DataFrame,
    packets: DataFrame,
    nodes: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Build the calibration dataset with `join_colocated_hours`, including older packets' `t` and `rh`."""
    colocated_hours = join_colocated_hours(
        readings, with_ambient(packets, "t", "rh"), nodes, stations, measurements
    )
    return colocated_hours.select(
        *NODE_SENSOR_KEY,
        "ts",
        "pollutant",
        "station",
        "value",
        "n_readings",
        "mean_r2",
        "t",
        "rh",
    )


def element_sensitivity(
    readings: DataFrame,
    packets: DataFrame,
    nodes: DataFrame,
    sensors: DataFrame,
    stations: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Summarize sensor-to-station correlations by element type and pollutant."""
    return (
        join_colocated_hours(readings, packets, nodes, stations, measurements)
        .groupBy(*NODE_SENSOR_KEY, "pollutant")
        .agg(
            F.count("*").alias("n_hours"),
            correlation("ln(mean_r2)", "value").alias("r"),
        )
        .filter(f"n_hours >= {MIN_HOURS} and r is not null")
        .join(sensors.select("sensor_id", "description"), "sensor_id")
        .groupBy("description", "pollutant")
        .agg(
            F.expr("count(*) as n_sensors"),
            F.expr("sum(n_hours) as n_hours"),
            F.expr("avg(r) as mean_correlation"),
            F.expr("min(r) as min_correlation"),
            F.expr("max(r) as max_correlation"),
        )
    )
