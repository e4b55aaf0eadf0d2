"""Test store commits, table creation, imports and the shared scratch folder."""

from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airledger import Store
from airledger.plans import setup
from airledger.scratch import get_shared_folder
from airledger.sources.export import Export, write_export
from airledger.store import (
    NULL_PARTITION,
    MetadataEntry,
    append,
    list_partitions,
    replace,
)
from airledger.tables import (
    AUDIT_FINDINGS,
    NODES,
    PACKETS,
    REJECTED_IMPORTS,
    SENSORS,
    Table,
)
from tests.builders import (
    make_df,
    make_node,
    make_packet,
    make_reading,
    make_sensor,
    tables,
    collect_tuples,
)

PARTITIONED_TABLE = Table("daily", {"value": "bigint", "day": "date"}, partition="day")
UNPARTITIONED_TABLE = Table("plain", {"value": "bigint"})


def days(*rows):
    return make_df(
        PARTITIONED_TABLE.schema,
        [(value, day and date(2024, 1, day)) for value, day in rows],
    )


def values(store, table=PARTITIONED_TABLE):
    return [value for (value,) in collect_tuples(store.read(table), "value")]


def test_partition_overwrite_preserves_other_partitions_and_can_clear_one(store):
    store.commit(append(PARTITIONED_TABLE, days((1, 1), (2, 2), (3, 3), (4, None))))
    snapshot_df = store.read(PARTITIONED_TABLE)
    assert set(list_partitions(snapshot_df, PARTITIONED_TABLE)) == store.partitions(
        PARTITIONED_TABLE
    )
    store.commit(
        replace(
            PARTITIONED_TABLE,
            days((20, 2)),
            ["2024-01-01", "2024-01-02", NULL_PARTITION],
        )
    )
    assert values(Store(store.spark, store.root)) == [3, 20]
    assert snapshot_df.count() == 4
    assert store.changed_partitions(PARTITIONED_TABLE, since=1) == {
        "2024-01-01",
        "2024-01-02",
        NULL_PARTITION,
    }


def test_failed_commit_leaves_store_unchanged(store):
    store.commit(append(PARTITIONED_TABLE, days((1, 1))), MetadataEntry("progress", 1))
    failing_df = days((0, 1)).withColumn(
        "value", F.raise_error(F.lit("made-up failure"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.commit(
            replace(PARTITIONED_TABLE, days((2, 1))),
            append(UNPARTITIONED_TABLE, failing_df),
            MetadataEntry("progress", 2),
        )
    reopened = Store(store.spark, store.root)
    assert (
        values(reopened),
        values(reopened, UNPARTITIONED_TABLE),
        reopened.note("progress"),
    ) == ([1], [], 1)


def test_commit_from_stale_writer_is_rejected(store):
    stale_store = Store(store.spark, store.root)
    store.commit(MetadataEntry("owner", "first"))
    with pytest.raises(RuntimeError, match="another job"):
        stale_store.commit(MetadataEntry("owner", "second"))
    stale_store.reload()
    assert stale_store.note("owner") == "first"


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(store):
    store.commit(
        append(PARTITIONED_TABLE, days((1, 1), (2, 2))),
        append(UNPARTITIONED_TABLE, days((1, 1))),
    )
    store.commit(
        append(PARTITIONED_TABLE, days((3, 1))),
        append(UNPARTITIONED_TABLE, days((2, 1))),
    )
    assert store.unused_folders() == []
    store.compact(max_folders=1)
    assert (values(store), values(store, UNPARTITIONED_TABLE)) == ([1, 2, 3], [1, 2])
    assert len(store.unused_folders()) == 4


def test_import_rejects_orphan_rows_and_their_dependents(store):
    export = tables(
        nodes=[make_node(1)],
        sensors=[make_sensor(1), make_sensor(2, node_id=9)],
        packets=[make_packet(1), make_packet(2, node_id=9)],
        readings=[
            make_reading(1, 1),
            make_reading(1, 2),
            make_reading(2, 1),
            make_reading(3, 3),
        ],
        measurements=[],
    )
    setup.import_tables(store, export)
    assert collect_tuples(setup.count_imported_rows(store, export)) == [
        ("measurements", 0, 0, 0),
        ("nodes", 1, 0, 1),
        ("packets", 2, 1, 1),
        ("readings", 4, 3, 1),
        ("sensors", 2, 1, 1),
    ]
    rejected_df = store.read(REJECTED_IMPORTS).filter("table_name = 'readings'")
    assert collect_tuples(
        rejected_df, "get_json_object(content, '$.packet_id')", "reason"
    ) == [
        ("1", "unknown_sensor"),
        ("2", "unknown_packet"),
        ("3", "unknown_packet"),
    ]


def test_import_applies_defaults_to_missing_columns_and_preserves_nulls(store):
    export = tables(
        nodes=[make_node(1, 0, -5.25)],
        sensors=[make_sensor(1, active=None)],
        packets=[make_packet(1)],
    )
    export["nodes"] = export["nodes"].drop("active", "attrs")
    export["packets"] = export["packets"].drop("insert_ts")
    start_time = datetime.now(UTC).replace(microsecond=0)
    setup.import_tables(store, export)
    assert collect_tuples(store.read(NODES), "active", "attrs", "geog") == [
        (True, "{}", "SRID=4326;POINT(-5.2500 0.0000)")
    ]
    assert collect_tuples(store.read(SENSORS), "active") == [(None,)]
    assert collect_tuples(store.read(PACKETS), "insert_ts") >= [(start_time,)]


def test_audit_reports_every_rule_violation_per_row(store, tmp_path):
    export = tables(
        nodes=[
            make_node(1, 90, -180, node_name="twin", attrs="null"),
            make_node(2, 90.0001, node_name="twin", attrs="{} {}"),
            make_node(3, node_name="Twin", attrs=None),
            *[make_node(4, node_name=None)] * 2,
        ],
        sensors=[make_sensor(1, active=None, description="", attrs="")],
        packets=[make_packet(None), make_packet(None)],
        readings=[(1, 1, float("nan"), None, 0.0)],
        measurements=[],
    )
    for name, df in export.items():
        write_export(df, str(tmp_path), name)
    summary_df = setup.audit_export(store, Export(store.spark, str(tmp_path)))
    assert summary_df.count() == 34
    assert collect_tuples(summary_df.filter("n_broken > 0")) == [
        ("nodes", "attrs", "json", 5, 1),
        ("nodes", "attrs", "not_null", 5, 1),
        ("nodes", "lat", "range", 5, 1),
        ("nodes", "node_id", "unique", 5, 2),
        ("nodes", "node_name", "unique", 5, 2),
        ("packets", "packet_id", "not_null", 2, 2),
        ("readings", "r2", "not_null", 1, 1),
        ("sensors", "active", "not_null", 1, 1),
        ("sensors", "attrs", "json", 1, 1),
    ]
    out_of_range_df = store.read(AUDIT_FINDINGS).filter("rule = 'range'")
    assert collect_tuples(out_of_range_df, "get_json_object(content, '$.node_id')") == [
        ("2",)
    ]


def test_create_tables_preserves_rows_unless_reset(store):
    setup.import_tables(store, tables(nodes=[make_node(1)]))
    setup.create_tables(store)
    assert store.spark.sql("select * from nodes").count() == 1
    with pytest.raises(ValueError, match="already hold rows"):
        setup.import_tables(store, tables(nodes=[make_node(2)]))
    setup.create_tables(store, reset=True)
    assert store.spark.sql("select * from nodes").count() == 0
    assert len(store.tables) == 5


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
