"""Key and constraint checks for the store, since Parquet does not enforce them.

Sensors and packets reference a node, and a reading references a packet and a sensor.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.pollutants import MEASUREMENT_KEY, pollutant_formula
from airledger.operators.ordered import add_row_numbers
from airledger.scratch import checkpoint_lookup_table

# The identity column of each table that has one. Foreign keys use the same column name.
ID_COLUMNS = {"nodes": "node_id", "sensors": "sensor_id", "packets": "packet_id"}

READING_KEY = ["packet_id", "sensor_id"]


def union_tables(
    tables: Mapping[str, DataFrame], label_column: str, *columns: str
) -> DataFrame:
    """Union the tables, labelling each row with its table name and filling missing columns with null."""
    labelled_dfs = [
        df.select(
            F.lit(name).alias(label_column),
            *(
                column if column in df.columns else F.lit(None).alias(column)
                for column in columns
            ),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)


def get_max_ids(*tables: DataFrame) -> dict[str, int]:
    """Return the maximum node, sensor and packet id across primary and foreign keys, each at least 0."""
    id_columns = list(ID_COLUMNS.values())
    ids = union_tables(
        {str(index): table for index, table in enumerate(tables)}, "origin", *id_columns
    )
    return (
        ids.selectExpr(*(f"greatest(max({name}), 0) as {name}" for name in id_columns))
        .first()
        .asDict()
    )


def with_match_flag(
    df: DataFrame, lookup: DataFrame, key: list[str], flag_column: str
) -> DataFrame:
    """Add `flag_column`, true if the row's key exists in `lookup`. `key` must be unique in `lookup`."""
    lookup_keys = lookup.select(*key, F.lit(True).alias(flag_column))
    return df.join(lookup_keys, key, "left").fillna({flag_column: False})


def anti_join_stored(batch: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Return the batch rows whose key is not in the much larger stored table.

    `key` must be unique in `batch`. A plain anti-join would shuffle the stored table. Instead, a small
    batch's keys are broadcast to filter the scan, and the anti-join uses only the matches.
    """
    matched = stored.join(checkpoint_lookup_table(batch.select(*key)), key, "left_semi")
    return batch.join(matched, key, "left_anti")


def find_orphans(
    nodes: DataFrame, sensors: DataFrame, packets: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one row per foreign key reference whose direct parent is missing."""
    orphans = {
        "sensors.node_id": sensors.join(nodes, "node_id", "left_anti"),
        "packets.node_id": packets.join(nodes, "node_id", "left_anti"),
        "readings.packet_id": readings.join(packets, "packet_id", "left_anti"),
        "readings.sensor_id": readings.join(sensors, "sensor_id", "left_anti"),
    }
    return union_tables(orphans, "foreign_key", *ID_COLUMNS.values())


def find_duplicate_keys(
    sensors: DataFrame,
    readings: DataFrame,
    staged_readings: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Find duplicate keys caused by reused slots, staged readings or renaming pollutants."""
    staged = staged_readings.select("seq", *READING_KEY).dropna().distinct()
    keys_by_table = {
        "sensors": sensors.select("node_id", "name"),
        "readings": readings.select(*READING_KEY).union(staged.select(*READING_KEY)),
        "measurements": measurements.withColumn(
            "pollutant", pollutant_formula()
        ).select(*MEASUREMENT_KEY),
    }
    duplicates = {
        name: df.groupBy(*df.columns)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
        for name, df in keys_by_table.items()
    }
    return union_tables(
        duplicates,
        "table_name",
        "node_id",
        "name",
        *READING_KEY,
        *MEASUREMENT_KEY,
        "n_rows",
    )


def check_staged_readings(
    staged_readings: DataFrame, packets: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Deduplicate staged readings by `seq`, adding the packet's `event_date` and failed rules as `faults`."""
    packet_dates = packets.selectExpr("packet_id", "date(sensor_ts) as event_date")
    staged = staged_readings.dropDuplicates(["seq"]).join(
        packet_dates, "packet_id", "left"
    )
    rules = {
        **{
            f"null_{name}": f"{name} is null"
            for name in (*READING_KEY, "r1", "r2", "volt")
        },
        "unknown_packet": "packet_id is not null and event_date is null",
        "unknown_sensor": "sensor_id is not null and not has_sensor",
    }
    violations = F.concat_ws(
        ",", *(F.when(F.expr(condition), rule) for rule, condition in rules.items())
    )
    staged = with_match_flag(staged, sensors, ["sensor_id"], "has_sensor")
    return staged.withColumn("faults", violations).drop("has_sensor")


def get_latest_corrections(valid_staged: DataFrame) -> DataFrame:
    """Return the latest staged row by `seq` for each packet and sensor."""
    latest_values = [F.max_by(name, "seq").alias(name) for name in ("r1", "r2", "volt")]
    return valid_staged.groupBy(*READING_KEY, "event_date").agg(
        *latest_values, F.max("seq").alias("seq")
    )


def group_duplicate_packets(packets: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per group of packets with the same node and contents, keyed by the lowest id."""
    reading_counts = readings.groupBy("packet_id").agg(F.count("*").alias("n"))
    return (
        packets.join(reading_counts, "packet_id", "left")
        .fillna({"n": 0})
        .groupBy("node_id", "sensor_ts", "p", "t", "rh", "attrs")
        .agg(
            F.expr("min(packet_id) as packet_id"),
            F.expr("count(*) as n_copies"),
            F.expr("min_by(n, packet_id) as n_readings"),
            F.expr("sum(n) - min_by(n, packet_id) as n_readings_dropped"),
        )
        .select(
            "packet_id",
            "node_id",
            "sensor_ts",
            "n_copies",
            "n_readings",
            "n_readings_dropped",
        )
    )


def gapless_ids(table: DataFrame, column: str) -> DataFrame:
    """Map each id in the table to its 1-based rank, `new_<column>`."""
    return checkpoint_lookup_table(
        add_row_numbers(table.select(column), [column], f"new_{column}")
    )


def with_new_ids(df: DataFrame, id_mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Add the new id for each id column in `df`, or null where the parent is missing."""
    for column, mapping in id_mappings.items():
        if column in df.columns:
            df = df.join(mapping, column, "left")
    return df
