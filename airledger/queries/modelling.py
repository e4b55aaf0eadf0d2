"""Modelling queries for sensor data and the official time series."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.models import (
    baselines,
    calibration,
    components,
    faults,
    profiles,
    response,
)
from airledger.operators.colocation import NODE_SENSOR_KEY
from airledger.plans import modelling
from airledger.queries.places import COLOCATION_TABLES
from airledger.queries.rehearsal import JobSandbox
from airledger.sources.export import Export
from airledger.store import Store

HELD_OUT_FROM = datetime(2024, 3, 28, tzinfo=UTC)


def approx_resistance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the operating range of each sensing element type from resistance quantiles."""
    tables = Export(spark, sf_dir).tables("readings", "sensors")
    return baselines.approx_resistance_quantiles(**tables)


def clipped_sensor_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each sensor's baseline resistance by iteratively removing outliers until none remain."""
    return baselines.clipped_sensor_baseline(Export(spark, sf_dir)["readings"])


def fit_sensor_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear NO2 calibration for every sensor co-located with a station."""
    return calibration.fit_sensor_calibration(
        **Export(spark, sf_dir).tables(*COLOCATION_TABLES)
    )


def fit_robust_response_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an outlier-robust power-law NO2 response curve for every sensor co-located with a station."""
    return response.fit_robust_response_curve(
        **Export(spark, sf_dir).tables(*COLOCATION_TABLES)
    )


def sensor_array_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the first two principal components of each node's sensor array."""
    tables = Export(spark, sf_dir).tables("readings", "packets", "sensors")
    return components.sensor_array_components(**tables)


def detect_faulty_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the sensors that are noisy, drifting, unresponsive or dead compared with their peers."""
    tables = Export(spark, sf_dir).tables("readings", "packets", "sensors")
    return faults.detect_faulty_sensors(**tables)


def cluster_daily_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the official series by the shape of their mean daily profile."""
    return profiles.cluster_daily_profiles(Export(spark, sf_dir)["measurements"])


def forecast_pollutants(
    spark: SparkSession, sf_dir: str, cutoff: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Forecast the 24 hours after `cutoff` for every official series, and record the error metrics."""
    sandbox = JobSandbox(spark, sf_dir)
    modelling.forecast_pollutants(sandbox.store, sandbox.export["measurements"], cutoff)
    return sandbox.store.read(modelling.FORECASTS)


def predict_no2_from_nodes(
    spark: SparkSession, sf_dir: str, test_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train and save one model on nodes co-located with stations, and predict hourly NO2 at every node."""
    sandbox = JobSandbox(spark, sf_dir)
    tables = sandbox.export.tables(*COLOCATION_TABLES, "sensors")
    modelling.train_no2_model(sandbox.store, **tables, test_from=test_from)
    return sandbox.store.read(modelling.NO2_ESTIMATES)


def transfer_calibrations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate calibrations through neighbouring nodes; list each sensor's calibration and NO2 statistics."""
    store = _run_calibration(spark, sf_dir)
    no2_stats = (
        store.read(modelling.CONCENTRATIONS)
        .groupBy(*NODE_SENSOR_KEY)
        .agg(F.count("no2").alias("n_concentrations"), F.avg("no2").alias("mean_no2"))
    )
    calibrations = store.read(modelling.CALIBRATIONS).join(
        no2_stats, NODE_SENSOR_KEY, "left"
    )
    return calibrations.fillna({"n_concentrations": 0})


def calibrated_node_no2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each node's calibrated sensors into one hourly NO2 value with its uncertainty."""
    return calibration.node_concentrations(
        _run_calibration(spark, sf_dir).read(modelling.CONCENTRATIONS)
    )


def _run_calibration(spark: SparkSession, sf_dir: str) -> Store:
    sandbox = JobSandbox(spark, sf_dir)
    tables = sandbox.export.tables(*COLOCATION_TABLES, "sensors")
    modelling.transfer_calibrations(sandbox.store, **tables)
    return sandbox.store
