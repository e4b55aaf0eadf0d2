"""Reports on stored telemetry and on node and sensor health."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import node_health, reports, signals
from airledger.scratch import new_scratch_path
from airledger.sources.export import Export, write_export


def readings_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report every reading with its labels and ambient values, in time order."""
    tables = Export(spark, sf_dir, parsed=["packets"]).tables(
        "readings", "packets", "sensors", "nodes"
    )
    return reports.readings_detail(**tables)


def readings_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the main report: hourly averages of 14 metrics per node and sensor label."""
    tables = Export(spark, sf_dir, parsed=["packets"]).tables(
        "readings", "packets", "sensors", "nodes"
    )
    return reports.readings_hourly(**tables)


def readings_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the readings per sensor and day, with subtotals."""
    return reports.readings_rollup(
        **Export(spark, sf_dir).tables("readings", "packets")
    )


def node_hourly_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one row per node and hour, pivoting the eight slots' mean resistances into columns."""
    tables = Export(spark, sf_dir, parsed=["packets"]).tables(
        "packets", "readings", "sensors"
    )
    return write_export(
        reports.node_hourly_wide(**tables),
        new_scratch_path(spark, "export"),
        "node_hourly_wide",
    )


def active_sensor_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the active sensors with their latest reading."""
    tables = Export(spark, sf_dir).tables("sensors", "nodes", "readings", "packets")
    return reports.active_sensor_status(**tables)


def node_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List gaps longer than one hour in each node's measurements."""
    return node_health.node_outages(Export(spark, sf_dir)["packets"])


def node_daily_coverage(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2024, 3, 26),
    last_day: date = date(2024, 3, 28),
) -> DataFrame:
    """Report each node's daily data coverage relative to the ten-second sampling interval."""
    export = Export(spark, sf_dir)
    return node_health.node_daily_coverage(
        export["nodes"], export["packets"], first_day, last_day
    )


def packet_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure late and out-of-order packet arrivals per node."""
    return node_health.packet_lateness(Export(spark, sf_dir)["packets"])


def stuck_sensor_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reports the same resistance."""
    return signals.stuck_sensor_runs(
        **Export(spark, sf_dir).tables("readings", "packets")
    )


def reading_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag readings that are high or low outliers relative to their neighbours in time."""
    return signals.reading_spikes(**Export(spark, sf_dir).tables("readings", "packets"))


def smooth_sensor_signal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply exponential smoothing to each sensor's resistance, with a one-hour half-life."""
    return signals.smooth_sensor_signal(
        **Export(spark, sf_dir).tables("readings", "packets")
    )


def sensor_baseline_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each sensor's daily median resistance against its first day with sufficient coverage."""
    tables = Export(spark, sf_dir).tables("readings", "packets", "sensors")
    return signals.sensor_baseline_drift(**tables)


def twin_sensor_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare readings from identical sensing elements installed in the same node."""
    return signals.twin_sensor_agreement(
        **Export(spark, sf_dir).tables("sensors", "readings")
    )
