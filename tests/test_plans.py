"""Test physical plan properties that affect performance at scale."""

import pytest

from airledger.operators import bulletins, messages, observations
from airledger.queries import official, places, telemetry
from airledger.scratch import checkpoint_lookup_table


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def test_filters_do_not_duplicate_parsing(plan, export):
    assert (
        plan(messages.parse_valid_packets(export["node_messages"])).count("parseJson")
        == 1
    )
    pairs_df = observations.parse_pairs(export["observation_pages"])
    assert plan(pairs_df.filter("reason is null and value > 0")).count("parseJson") == 1
    lines_df = bulletins.parse_lines(export["bulletin_pages"])
    assert plan(lines_df.filter("reason is null and value > 0")).count(".decode(") == 1


def test_hourly_report_avoids_python_udfs_and_prunes_columns(plan, spark, export):
    plan_text = plan(telemetry.readings_hourly(spark, export.folder), "formatted")
    assert plan_text.count("parseJson") == 1
    assert "Python" not in plan_text
    assert "insert_ts" not in plan_text


def test_time_filters_are_pushed_down(plan, spark, export):
    for query, column in [
        (official.latest_measurements, "ts"),
        (telemetry.node_daily_coverage, "sensor_ts"),
    ]:
        assert f"GreaterThanOrEqual({column}," in plan(
            query(spark, export.folder), "formatted"
        )


def test_spatial_joins_avoid_broadcast_and_cartesian_product(
    plan, spark, export, as_if_large
):
    for query in (
        places.nearest_station,
        places.interpolate_no2_at_nodes,
        places.sensor_station_hourly,
    ):
        plan_text = plan(query(spark, export.folder))
        assert "Broadcast" not in plan_text
        assert "Cartesian" not in plan_text


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    plan, spark, monkeypatch, n_rows, is_broadcast
):
    monkeypatch.setattr("airledger.scratch.MAX_BROADCAST_BYTES", 1000)
    joined_df = spark.range(5000).join(
        checkpoint_lookup_table(spark.range(n_rows)), "id"
    )
    assert ("strategy=broadcast" in plan(joined_df, "extended")) == is_broadcast
