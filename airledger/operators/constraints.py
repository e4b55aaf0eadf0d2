"""Row-level and uniqueness constraint checks for the core tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import json_values as js
from airledger.operators.integrity import with_match_flag
from airledger.scratch import checkpoint_lookup_table

# Columns to validate, by table and rule.
RULES = {
    "nodes": {
        "not_null": ("node_id", "active", "lat", "lon", "attrs"),
        "range": ("lat", "lon"),
        "unique": ("node_id", "node_name"),
        "json": ("attrs",),
    },
    "sensors": {
        "not_null": ("sensor_id", "node_id", "name", "description", "active", "attrs"),
        "unique": ("sensor_id",),
        "json": ("attrs",),
    },
    "packets": {
        "not_null": ("packet_id", "node_id", "insert_ts", "sensor_ts", "attrs"),
        "unique": ("packet_id",),
        "json": ("attrs",),
    },
    "readings": {"not_null": ("packet_id", "sensor_id", "r1", "r2", "volt")},
    "measurements": {"not_null": ("station", "pollutant", "ts", "value")},
}

MAX_DEGREES = {"lat": 90, "lon": 180}

FINDING_KEY = ["table_name", "column_name", "rule"]


def findings(name: str, rows: DataFrame) -> DataFrame:
    """Return one row per constraint violation, with the source row serialized as JSON in `content`.

    Nulls violate only `not_null`. Every row with a duplicated value violates `unique`.
    """
    row_json = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    checks = []
    for rule, column in _list_checks(name):
        match rule:
            case "not_null":
                is_violation = F.isnull(column)
            case "range":
                is_violation = F.abs(column) > MAX_DEGREES[column]
            case "unique":
                duplicates = (
                    rows.groupBy(column).count().filter("count > 1").select(column)
                )
                rows = with_match_flag(
                    rows,
                    checkpoint_lookup_table(duplicates),
                    [column],
                    f"shares_{column}",
                )
                is_violation = F.col(f"shares_{column}")
            case "json":
                rows = js.with_parsed_json(rows, column)
                is_violation = F.isnotnull(column) & F.isnull("document")
        checks.append(F.when(is_violation, F.expr(_finding_key(name, column, rule))))
    return rows.select(
        F.inline(F.array_compact(F.array(*checks))), row_json.alias("content")
    )


def summary(tables: dict[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Return the row count (`n_rows`) and violation count (`n_broken`) per table, column and rule."""

    def build_rule_rows(name: str) -> DataFrame:
        keys = ", ".join(
            _finding_key(name, column, rule) for rule, column in _list_checks(name)
        )
        return (
            tables[name]
            .selectExpr("count(*) as n_rows")
            .selectExpr(f"inline(array({keys}))", "n_rows")
        )

    counts = violations.groupBy(*FINDING_KEY).agg(F.count("*").alias("n_broken"))
    return (
        reduce(DataFrame.union, map(build_rule_rows, tables))
        .join(counts, FINDING_KEY, "left")
        .fillna(0)
    )


def _list_checks(name: str) -> list[tuple[str, str]]:
    return [
        (rule, column) for rule, columns in RULES[name].items() for column in columns
    ]


def _finding_key(*values: str) -> str:
    return (
        "struct("
        + ", ".join(f"'{value}' as {key}" for key, value in zip(FINDING_KEY, values))
        + ")"
    )
