"""Table definitions for the store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: its name and a mapping of column names to SQL types.

    A table can be partitioned by a date column and by the hash bucket of the `bucket_by` column.
    """

    name: str
    columns: dict[str, str]
    partition: str | None = None
    bucket_by: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def without(self, *names: str) -> "Table":
        """Return an unpartitioned copy of this definition without the given columns."""
        remaining_columns = {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in names
        }
        return Table(self.name, remaining_columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the table's columns from `df` and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {sql_type}) as {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def padded(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's schema, filling missing columns with null."""
        missing_columns = [name for name in self.columns if name not in df.columns]
        return self.conform(
            df.selectExpr("*", *(f"null as {name}" for name in missing_columns))
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. `limit(0)` lets the optimizer prune joins with it."""
        return spark.createDataFrame([], self.schema).limit(0)


# `created_seq` is the registration that created the node, or null for an imported node.
# `first_seq` and `last_seq` are its first and last accepted registrations.
NODES = Table(
    "nodes",
    {
        "node_id": "bigint",
        "node_name": "string",
        "description": "string",
        "active": "boolean",
        "lat": "decimal(6,4)",
        "lon": "decimal(7,4)",
        "geog": "string",
        "attrs": "string",
        "created_seq": "bigint",
        "first_seq": "bigint",
        "last_seq": "bigint",
    },
    bucket_by="node_id",
)

# One row per sensor element ever installed in a slot (`name`). `opened_seq` and `retired_seq` are the
# messages that installed and retired it, or null for events that predate the import.
SENSORS = Table(
    "sensors",
    {
        "sensor_id": "bigint",
        "node_id": "bigint",
        "name": "string",
        "description": "string",
        "active": "boolean",
        "attrs": "string",
        "opened_seq": "bigint",
        "retired_seq": "bigint",
    },
    bucket_by="node_id",
)

# `seq` is the message that delivered the packet, and `event_date` is the date of `sensor_ts`.
# `original_ts` is the timestamp reported by the node; it is null unless `sensor_ts` has been repaired.
PACKETS = Table(
    "packets",
    {
        "packet_id": "bigint",
        "node_id": "bigint",
        "insert_ts": "timestamp",
        "sensor_ts": "timestamp",
        "p": "double",
        "t": "double",
        "rh": "double",
        "attrs": "string",
        "seq": "bigint",
        "original_ts": "timestamp",
        "event_date": "date",
    },
    partition="event_date",
)

# Readings are partitioned by their packet's `event_date`.
READINGS = Table(
    "readings",
    {
        "packet_id": "bigint",
        "sensor_id": "bigint",
        "r1": "double",
        "r2": "bigint",
        "volt": "double",
        "event_date": "date",
    },
    partition="event_date",
)

# `ts` is the end of the measured hour. `source` and `seq` identify the loader and page that wrote the value.
MEASUREMENTS = Table(
    "measurements",
    {
        "station": "string",
        "pollutant": "string",
        "ts": "timestamp",
        "value": "bigint",
        "source": "string",
        "seq": "bigint",
        "renamed_from": "string",
        "event_month": "date",
    },
    partition="event_month",
)

CORE_TABLES = (NODES, SENSORS, PACKETS, READINGS, MEASUREMENTS)

COMBINED_MEASUREMENTS = Table(
    "combined_measurements",
    {
        "station": "string",
        "pollutant": "string",
        "ts": "timestamp",
        "value": "bigint",
        "source": "string",
        "n_candidates": "bigint",
        "event_month": "date",
    },
    partition="event_month",
)

# The first page without data lines in each backfill run of the CSV feed.
BULLETIN_STOPS = Table("bulletin_stops", {"run_id": "bigint", "stop_seq": "bigint"})

# The outcome of each yearly request in a refetch. `seq` is its last response. `n_added`, `n_changed` and
# `n_unchanged` count the keys for which it took precedence, compared with the table's previous values.
OBSERVATION_FETCHES = Table(
    "observation_fetches",
    {
        "datastream_id": "bigint",
        "range_year": "int",
        "seq": "bigint",
        "status": "string",
        "n_pairs": "bigint",
        "n_added": "bigint",
        "n_changed": "bigint",
        "n_unchanged": "bigint",
        "run_date": "date",
    },
    partition="run_date",
)

REPORT_LABELS = ("node_name", "node_description", "sensor_name", "sensor_description")
CHANNEL_VALUES = ("signal_res", "heater_res", "volt")
AMBIENT_VALUES = (
    "g",
    "h",
    "p",
    "t",
    "rh",
    "th",
    "cfg",
    "co2",
    "iaq",
    "voc",
    "iac_comp",
)
REPORT_VALUES = CHANNEL_VALUES + AMBIENT_VALUES

HOURLY = Table(
    "hourly",
    {
        **dict.fromkeys(REPORT_LABELS, "string"),
        "ts": "timestamp",
        **dict.fromkeys(REPORT_VALUES, "double"),
        "event_date": "date",
    },
    partition="event_date",
    bucket_by="node_name",
)

# Every (node, sensor) pair in the hourly report, with its labels in that report.
HOURLY_LABELS = Table(
    "hourly_labels",
    {
        "node_id": "bigint",
        "sensor_id": "bigint",
        **dict.fromkeys(REPORT_LABELS, "string"),
    },
    bucket_by="node_name",
)

# Sums and counts for the hourly report, keyed by id to allow exact incremental updates and relabelling.
HOURLY_TOTALS = Table(
    "hourly_totals",
    {
        **HOURLY_LABELS.columns,
        "ts": "timestamp",
        **{f"{value}_sum": "double" for value in REPORT_VALUES},
        **{f"{value}_count": "bigint" for value in REPORT_VALUES},
        "event_date": "date",
    },
    partition="event_date",
    bucket_by="node_name",
)

VALID_STAGED_READINGS = Table(
    "valid_staged_readings",
    {
        "seq": "bigint",
        "packet_id": "bigint",
        "sensor_id": "bigint",
        "r1": "double",
        "r2": "bigint",
        "volt": "double",
    },
)

REJECTED_STAGED_READINGS = Table(
    "refused_staged_readings", {**VALID_STAGED_READINGS.columns, "faults": "string"}
)

REJECTED_MESSAGES = Table(
    "refused_messages",
    {
        "seq": "bigint",
        "received_at": "timestamp",
        "sender": "string",
        "kind": "string",
        "reason": "string",
        "body": "string",
        "received_date": "date",
    },
    partition="received_date",
)

# Shared quarantine table for the measurement workflow. `origin` is 'bulletins', 'observations' or 'renaming';
# `position` is the line or pair number within page `seq`, or 0 when the whole page is rejected.
REJECTED_FEED_ROWS = Table(
    "refused_feed_rows",
    {
        "origin": "string",
        "job": "string",
        "seq": "bigint",
        "position": "bigint",
        "datastream_id": "bigint",
        "reason": "string",
        "content": "string",
    },
)

# `content` is the rejected row as JSON.
REJECTED_IMPORTS = Table(
    "refused_imports", {"table_name": "string", "reason": "string", "content": "string"}
)

# One finding per row and violated rule in an audited export. `content` is the offending row as JSON.
AUDIT_FINDINGS = Table(
    "audit_findings",
    dict.fromkeys(("table_name", "column_name", "rule", "content"), "string"),
)
