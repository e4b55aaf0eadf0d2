"""Read and write exports: directories with one `<table>.parquet` file or subdirectory per table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from airledger.concurrency import repartition_across_cores
from airledger.session import configure
from airledger.tables import (
    MEASUREMENTS,
    NODES,
    PACKETS,
    READINGS,
    SENSORS,
    VALID_STAGED_READINGS,
    Table,
)

STATIONS = Table(
    "stations",
    {
        "station_id": "bigint",
        "station": "string",
        "lat": "decimal(6,4)",
        "lon": "decimal(7,4)",
    },
)

# The JSON feed's datastream catalog.
DATASTREAMS = Table(
    "datastreams",
    {"datastream_id": "bigint", "station": "string", "pollutant": "string"},
)

# In all raw tables, `seq` is the arrival order. A replayed row has the same `seq` and contents.
NODE_MESSAGES = Table(
    "node_messages",
    {
        "seq": "bigint",
        "received_at": "timestamp",
        "sender": "string",
        "kind": "string",
        "body": "string",
    },
)

BULLETIN_PAGES = Table(
    "bulletin_pages",
    {
        "seq": "bigint",
        "fetched_at": "timestamp",
        "run_id": "bigint",
        "job": "string",
        "station_list": "string",
        "date_from": "date",
        "date_to": "date",
        "body": "binary",
    },
)

OBSERVATION_PAGES = Table(
    "observation_pages",
    {
        "seq": "bigint",
        "fetched_at": "timestamp",
        "job": "string",
        "datastream_id": "bigint",
        "range_start": "timestamp",
        "range_end": "timestamp",
        "body": "string",
    },
)

EXPORT_TABLES = {
    table.name: table
    for table in (
        NODES.without("geog", "created_seq", "first_seq", "last_seq"),
        SENSORS.without("opened_seq", "retired_seq"),
        PACKETS.without("seq", "original_ts", "event_date"),
        READINGS.without("event_date"),
        MEASUREMENTS.without("source", "seq", "renamed_from", "event_month"),
        Table("staged_readings", VALID_STAGED_READINGS.columns),
        STATIONS,
        DATASTREAMS,
        NODE_MESSAGES,
        BULLETIN_PAGES,
        OBSERVATION_PAGES,
    )
}

# Tables whose payloads are always parsed after reading.
RAW_TABLES = ("node_messages", "bulletin_pages", "observation_pages")


class Export:
    """Reads exported tables by name, e.g. `export["packets"]`.

    Text compresses well but is expensive to parse, so raw tables and those listed in `parsed` are
    repartitioned if they have too few input splits to use the cluster. Large tables are not shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str, parsed: Collection[str] = ()):
        self.spark = configure(spark)
        self.folder = folder
        self._parsed = {*RAW_TABLES, *parsed}

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(EXPORT_TABLES[name].schema).parquet(
            self._path(name)
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        if name in self._parsed and 2 * df.rdd.getNumPartitions() <= num_cores:
            return repartition_across_cores(df, df.columns[0])
        return df

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, suitable for passing as keyword arguments."""
        return {name: self[name] for name in names}

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, so missing columns can be detected."""
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def write_export(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to an export directory and read it back. Fails if the table already exists."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
