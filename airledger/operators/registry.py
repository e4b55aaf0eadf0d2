"""The node and sensor registry, and the logic that applies registrations and replacements to it."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import json_values as js
from airledger.functions.geo import point_ewkt
from airledger.operators.integrity import get_max_ids
from airledger.operators.messages import CHANNEL_SUFFIXES
from airledger.operators.ordered import (
    exceeds_task_row_limit,
    add_range_slices,
    add_window_aggregates,
)
from airledger.operators.spans import LOWEST, IntervalLookup
from airledger.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_lookup_table,
)
from airledger.tables import NODES, SENSORS, Table

SLOT_KEY = ["node_id", "name"]

# Maximum number of slots stored per node in the directory. No real device has this many.
MAX_INLINE_SLOTS = 64

# A node's sensor history is collected into one row only if it has at most this many sensors.
LISTED_SENSORS = 64


class SensorAssignments:
    """The seq interval during which each `sensor_id` was assigned to its slot.

    For most nodes, `histories` resolves all channels of a packet in one lookup. The `busy_nodes` have
    too much history to scan for every packet, so each of their channels is looked up in `spans`.
    """

    COLUMNS = ("name", "sensor_id", "opened_seq", "retired_seq")

    def __init__(self, sensors: DataFrame):
        assignments = get_active_or_retired_sensors(sensors).select(
            "node_id", *self.COLUMNS, "description"
        )
        counts = assignments.groupBy("node_id").count()
        self.busy_nodes = checkpoint_lookup_table(
            counts.filter(F.col("count") > LISTED_SENSORS).select("node_id")
        )
        self.spans = IntervalLookup(
            assignments.join(self.busy_nodes, "node_id", "left_semi"),
            SLOT_KEY,
            *self.COLUMNS[2:],
        )
        self._listed = assignments.join(self.busy_nodes, "node_id", "left_anti")

    def histories(self, *extra_columns: str) -> DataFrame:
        """Return a `history` array of sensors, with any `extra_columns`, for each node not in `busy_nodes`."""
        history = F.collect_list(F.struct(*self.COLUMNS, *extra_columns)).alias(
            "history"
        )
        return self._listed.groupBy("node_id").agg(history)


@dataclass(frozen=True)
class Registry:
    """The nodes and sensors tables, and the highest ids they contain or reference."""

    nodes: DataFrame
    sensors: DataFrame
    highest_node_id: int
    highest_sensor_id: int

    @classmethod
    def from_export(cls, nodes: DataFrame, sensors: DataFrame) -> "Registry":
        """Build a registry from exported tables."""
        max_ids = get_max_ids(nodes, sensors)
        return cls(
            NODES.padded(nodes.withColumn("geog", point_ewkt())),
            SENSORS.padded(sensors),
            max_ids["node_id"],
            max_ids["sensor_id"],
        )

    @cached_property
    def directory(self) -> DataFrame:
        """The result of `directory_with` for the default slot limit."""
        return self.directory_with(MAX_INLINE_SLOTS)

    def directory_with(self, n_slots: int) -> DataFrame:
        """Build a lookup table from `node_name` to `node_id`, `created_seq` and the first `n_slots` filled `slots`."""
        slots = _collect_channel_keys(self.sensors, n_slots)
        return checkpoint_lookup_table(
            _get_node_ids_by_name(self.nodes).join(slots, "node_id", "left")
        )

    @cached_property
    def fittings(self) -> SensorAssignments:
        """The seq interval during which each `sensor_id` was assigned to its slot."""
        return SensorAssignments(self.sensors)

    def after(self, requests: DataFrame) -> "Registry":
        """Return a new registry with the valid rows of `messages.parse_requests` applied in seq order."""
        requests, metrics = checkpoint_with_metrics(
            requests.filter("reason is null").drop("body").dropDuplicates(["seq"]),
            n_slots=F.expr("coalesce(sum(size(slots)), 0)"),
        )
        nodes = _upsert_nodes(self.nodes, requests.filter("kind = 'register'"))
        nodes, highest_node_id = _assign_missing_ids(
            nodes, NODES, "node_id", self.highest_node_id
        )
        assignments = _build_slot_assignments(
            _build_slot_events(requests, nodes), metrics["n_slots"]
        )
        sensors = _apply_slot_assignments(self.sensors, assignments)
        sensors, highest_sensor_id = _assign_missing_ids(
            sensors, SENSORS, "sensor_id", self.highest_sensor_id
        )
        return Registry(nodes, sensors, highest_node_id, highest_sensor_id)

    def backdated(self) -> "Registry":
        """Return the registry as if each node's first registration had preceded all its packets."""
        sensors = self.sensors.join(
            self.nodes.select("node_id", "created_seq"), "node_id", "left"
        )
        return replace(
            self,
            nodes=NODES.padded(self.nodes.drop("created_seq")),
            sensors=SENSORS.conform(
                sensors.withColumn("opened_seq", F.nullif("opened_seq", "created_seq"))
            ),
        )


def split_directory_by_layout(directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalize a directory into two lookup tables, which stay small because most nodes have the same slots.

    The first maps a node to its `layout` and `filled_seqs`, the seqs of the messages that filled its last slots.
    The second maps a layout to its `slots`, in the order they were filled.
    """
    nodes = directory.withColumns(
        {
            "filled_seqs": F.array_remove("slots.since", LOWEST),
            "slots": F.transform("slots", lambda slot: slot.dropFields("since")),
        }
    )
    layouts = checkpoint_lookup_table(
        nodes.groupBy("slots").agg(F.min("node_id").alias("layout"))
    )
    nodes = nodes.withColumnRenamed("slots", "own").join(
        layouts, F.expr("own <=> slots")
    )
    return checkpoint_lookup_table(nodes.drop("own", "slots")), layouts


def get_active_or_retired_sensors(sensors: DataFrame) -> DataFrame:
    """Return the sensors that are active or were retired by a message."""
    return sensors.filter("active or retired_seq is not null")


def get_filled_slots(sensors: DataFrame) -> DataFrame:
    """Return each slot that holds a sensor, with the seq at which it was first filled as `since`.

    A replacement refills the slot immediately, so a filled slot never becomes empty.
    """
    since = F.expr(f"min(coalesce(opened_seq, {LOWEST}L)) as since")
    return get_active_or_retired_sensors(sensors).groupBy(*SLOT_KEY).agg(since)


def list_nodes(nodes: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return every node with `n_slots`, the number of its slots that hold an active sensor."""
    slot_counts = (
        sensors.filter("active")
        .groupBy("node_id")
        .agg(F.count_distinct("name").alias("n_slots"))
    )
    return nodes.join(slot_counts, "node_id", "left").fillna({"n_slots": 0})


def list_sensors(nodes: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return every sensor with its node name, a non-null `active` flag, and `active_since` from its attrs."""
    active_since = js.string_value(js.get_field("active since"))
    return (
        js.with_parsed_json(sensors, "attrs")
        .withColumns({"active": F.expr("active is true"), "active_since": active_since})
        .drop("document")
        .join(nodes.select("node_id", "node_name"), "node_id", "left")
    )


def _get_node_ids_by_name(nodes: DataFrame) -> DataFrame:
    """Return `node_id` and `created_seq` per node name, keeping the lowest id if an export has duplicates."""
    return nodes.groupBy("node_name").agg(
        F.min("node_id").alias("node_id"),
        F.min_by("created_seq", "node_id").alias("created_seq"),
    )


def _collect_channel_keys(sensors: DataFrame, n_slots: int) -> DataFrame:
    """Collect each node's filled `slots` with their packet keys, which are null for a malformed slot name.

    The array holds the first `n_slots` slots in the order they were filled, regardless of history length.
    """
    stem = "if(startswith(name, 'S') and endswith(name, '_ID'), left(name, length(name) - 3), null)"
    keys = ", ".join(
        f"{stem} || '{suffix}' as {name}" for name, suffix in CHANNEL_SUFFIXES.items()
    )
    slots = F.expr(f"sort_array(collect_list(struct(since, name, {keys}))) as slots")
    slot_rank = F.row_number().over(
        Window.partitionBy("node_id").orderBy("since", "name")
    )
    first_slots = (
        get_filled_slots(sensors)
        .withColumn("place", slot_rank)
        .filter(F.col("place") <= n_slots)
    )
    return first_slots.groupBy("node_id").agg(slots)


def _upsert_nodes(nodes: DataFrame, registrations: DataFrame) -> DataFrame:
    """Upsert nodes by name, using the latest registration's position and description. New nodes have a null id."""
    latest = registrations.groupBy("node_name").agg(
        F.min("seq").alias("earliest_seq"),
        F.expr("max(struct(seq, description, lat, lon)) as latest"),
    )
    existing_nodes = nodes.join(latest, "node_name", "left")
    new_nodes = latest.join(nodes, "node_name", "left_anti").selectExpr(
        "*", "true as active", "'{}' as attrs", "earliest_seq as created_seq"
    )
    merged = existing_nodes.unionByName(
        new_nodes, allowMissingColumns=True
    ).withColumns(
        {
            "description": F.expr(
                "if(latest is null, description, latest.description)"
            ),
            "lat": F.coalesce("latest.lat", "lat"),
            "lon": F.coalesce("latest.lon", "lon"),
            "first_seq": F.coalesce("first_seq", "earliest_seq"),
            "last_seq": F.coalesce("latest.seq", "last_seq"),
        }
    )
    return merged.withColumn("geog", point_ewkt())


def _build_slot_events(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Explode requests into one row per slot, for nodes that existed when the request arrived."""
    return (
        requests.join(
            checkpoint_lookup_table(_get_node_ids_by_name(nodes)), "node_name"
        )
        .filter("created_seq is null or created_seq <= seq")
        .selectExpr(
            "node_id",
            "seq",
            "if(kind = 'replace', seq, null) as swap_seq",
            "explode(slots) as (name, description)",
            "attrs",
        )
    )


def _build_slot_assignments(events: DataFrame, n_events: int) -> DataFrame:
    """Split each slot's events at its replacements, returning one row per sensor assignment.

    `swap_seq` is the replacement that started the assignment, or null before the first replacement.
    `last_edit` is the assignment's latest update, and `removed_seq` is the replacement that ended it.
    """
    sliced = add_range_slices(
        events, SLOT_KEY, ["seq"], needed=exceeds_task_row_limit(n_events)
    )
    events = add_window_aggregates(
        sliced, SLOT_KEY, ["seq"], max_before={"previous_swap": "swap_seq"}
    )
    # Every event updates its own assignment, and a replacement also closes the previous one.
    changes = events.selectExpr(
        *SLOT_KEY,
        """inline(array(
            named_struct(
                'swap_seq', coalesce(swap_seq, previous_swap),
                'edit', struct(seq, description, attrs),
                'removed_seq', null),
            named_struct('swap_seq', previous_swap, 'edit', null, 'removed_seq', swap_seq)))""",
    )
    assignments = changes.groupBy(*SLOT_KEY, "swap_seq").agg(
        F.min("edit.seq").alias("first_edit_seq"),
        F.max("edit").alias("last_edit"),
        F.max("removed_seq").alias("removed_seq"),
    )
    return checkpoint(assignments)


def _apply_slot_assignments(sensors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Update a slot's active sensors, if any, from its initial assignment. Insert the rest with null ids."""
    initial_assignments = assignments.filter("swap_seq is null").withColumn(
        "active", F.lit(True)
    )
    existing_sensors = sensors.join(initial_assignments, [*SLOT_KEY, "active"], "left")
    unmatched = initial_assignments.join(
        sensors, [*SLOT_KEY, "active"], "left_anti"
    ).drop("active")
    new_sensors = (
        assignments.filter("swap_seq is not null")
        .unionByName(unmatched.filter("last_edit is not null"))
        .selectExpr("*", "true as active", "first_edit_seq as opened_seq")
    )
    return existing_sensors.unionByName(
        new_sensors, allowMissingColumns=True
    ).withColumns(
        {
            "description": F.coalesce("last_edit.description", "description"),
            "attrs": F.coalesce("last_edit.attrs", "attrs"),
            "active": F.expr("active and removed_seq is null"),
            "retired_seq": F.coalesce("removed_seq", "retired_seq"),
        }
    )


def _assign_missing_ids(
    df: DataFrame, table: Table, id_column: str, highest: int
) -> tuple[DataFrame, int]:
    """Fill null ids with unused ones, checkpoint to keep them stable, and return the rows and the highest id."""
    new_id = F.monotonically_increasing_id() + (highest + 1)
    df = table.conform(df.withColumn(id_column, F.coalesce(id_column, new_id)))
    df, metrics = checkpoint_with_metrics(df, highest=F.max(id_column))
    return df, max(highest, metrics["highest"] or 0)
